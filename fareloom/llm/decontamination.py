"""Detect n-gram overlap between documents and benchmarks with an Aho-Corasick automaton.

Texts are normalized to lowercase words separated by single spaces. Every word n-gram of a benchmark
item becomes a pattern in the automaton, which scans each document once. Matches are mapped back to
offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import map_texts
from fareloom.llm.columns import (
    text_digest,
    join_lookup_table,
    temp_column_name,
    text_or_empty,
    flatten_struct,
    with_struct_column,
)
from fareloom.operators.joins import union_batches
from fareloom.sources.scratch import materialize

SPAN_SCHEMA = "struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>"
MATCHES_SCHEMA = (
    f"struct<n_words: bigint, spans: array<{SPAN_SCHEMA}>, item_ids: array<string>>"
)
SPACE = ord(" ")
# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte length.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
).lower()


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds and input columns for overlap detection.

    An n-gram is ``window_words`` consecutive words from one of an item's ``item_columns`` (such as a
    question or answer), or the whole value if it is shorter. A document is contaminated if it has a match
    and at least ``percent`` percent of its words are matched.

    An automaton needs about 500 bytes of memory per byte of benchmark text. Above ``automaton_bytes`` of
    text, items are sharded across several automata that take one pass each; the result is the same.
    """

    window_words: int = 13
    percent: int = 5
    text_column: str = "text"
    item_id_column: str = "item_id"
    item_columns: Sequence[str] = ("text",)
    automaton_bytes: int = 512 * 1024


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that patterns match only whole words. Decodes one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class _OverlapScanner:
    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = text.translate(NORMALIZATION_TABLE).split()
            size = min(window_words, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                item_ids_by_ngram[_join_padded_words(words[start : start + size])].add(
                    item_id
                )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(item_ids_by_ngram):
            self.automaton.add_word(ngram, ngram_id)
        self.automaton.make_automaton()
        self.sizes = np.array([ngram.count(" ") - 1 for ngram in item_ids_by_ngram])
        self.owners = list(item_ids_by_ngram.values())

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        return [self._scan(text) for text in texts]

    def _scan(self, text: bytes) -> tuple:
        normalized = text.translate(NORMALIZATION_TABLE)
        words = normalized.split()
        matches = (
            list(self.automaton.iter(_join_padded_words(words))) if self.owners else []
        )
        if not matches:
            return len(words), [], []
        match_ends, ngram_ids = np.array(matches).T
        byte_values = np.frombuffer(normalized, np.uint8)
        word_starts, word_ends = _find_true_runs(byte_values != SPACE)
        match_end_words = (
            np.searchsorted(np.cumsum(word_ends - word_starts + 1), match_ends) + 1
        )
        count_by_word = partial(np.bincount, minlength=len(words) + 1)
        first_word, end_word = _find_true_runs(
            np.cumsum(
                count_by_word(match_end_words - self.sizes[ngram_ids])
                - count_by_word(match_end_words)
            )
            > 0
        )
        char_offsets = np.concatenate([[0], np.cumsum(byte_values & 0xC0 != 0x80)])
        spans = np.stack(
            [
                first_word,
                end_word,
                char_offsets[word_starts[first_word]],
                char_offsets[word_ends[end_word - 1]],
            ],
            axis=1,
        )
        item_ids = set().union(
            *(self.owners[ngram_id] for ngram_id in np.unique(ngram_ids))
        ) - {None}
        return len(words), list(map(tuple, spans.tolist())), sorted(item_ids)


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end_word", F.greatest(last_span["end_word"], span["end_word"])
        )
        extended_span = extended_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["first_word"] <= last_span["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"array<{SPAN_SCHEMA}>"), merge_span
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules, output_col: str
) -> DataFrame:
    item_text = F.explode(
        F.array(
            *(text_or_empty(column).cast("binary") for column in rules.item_columns)
        )
    )
    items = benchmark.select(
        F.col(rules.item_id_column).cast("string").alias("id"), item_text.alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / rules.automaton_bytes)

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == shard
        ).collect()
        make_scanner = partial(
            _OverlapScanner,
            [(item.id, bytes(item.text)) for item in shard_items],
            rules.window_words,
        )
        return map_texts(make_scanner, MATCHES_SCHEMA, rules.text_column)

    scanned = with_struct_column(docs, output_col, match_shard(0))
    if n_shards == 1:
        return scanned

    # Materialize just the matches of each remaining shard, so only one automaton is in memory at a time.
    digest_col = temp_column_name(scanned, "digest")
    other_matches_col = temp_column_name(scanned, "others")
    matches = F.col(output_col)
    texts = docs.select(
        rules.text_column, text_digest(rules.text_column).alias(digest_col)
    )
    shard_matches = union_batches(
        materialize(
            with_struct_column(texts, output_col, match_shard(shard))
            .filter(F.size(matches["spans"]) > 0)
            .select(digest_col, output_col)
        )
        for shard in range(1, n_shards)
    )
    matches_by_digest = materialize(
        shard_matches.distinct()
        .groupBy(digest_col)
        .agg(F.collect_list(output_col).alias(other_matches_col))
    )
    joined = join_lookup_table(
        scanned.withColumn(digest_col, text_digest(rules.text_column)),
        matches_by_digest,
        [digest_col],
    )
    all_matches = F.coalesce(
        F.array_append(other_matches_col, matches), F.array(matches)
    )
    merged = matches.withField("spans", _merge_spans(F.flatten(all_matches["spans"])))
    merged = merged.withField(
        "item_ids", F.sort_array(F.array_distinct(F.flatten(all_matches["item_ids"])))
    )
    return joined.withColumn(output_col, merged).drop(digest_col, other_matches_col)


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules, output_col: str
) -> DataFrame:
    matches = F.col(output_col)
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        matches["spans"],
        zero,
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rules.percent * matches["n_words"])
    overlap = matches.withField("n_hit", n_hit).withField(
        "contaminated", is_contaminated
    )
    return _with_matches(docs, benchmark, rules, output_col).withColumn(
        output_col, overlap
    )


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Add or overwrite the columns ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    A word is matched if it is part of any matching n-gram. ``spans`` are the runs of matched words: their
    word indices, plus ``start`` and ``end`` code point offsets in the original text, all zero-based and
    end-exclusive. ``item_ids`` are the distinct ids of all items with a matching n-gram, sorted as strings.

    Texts are never truncated, and each row is evaluated independently, including duplicates. A null or
    empty document has no words and is not contaminated; a null or empty item has no n-grams. An item with
    a null id still matches but is omitted from ``item_ids``. An empty benchmark flags no documents, and
    empty input returns no rows.
    """
    overlap_col = temp_column_name(docs, "overlap")
    return flatten_struct(
        _with_overlap(docs, benchmark, rules, overlap_col), overlap_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that ``find_overlap`` flags as contaminated, leaving all columns unchanged."""
    overlap_col = temp_column_name(docs, "overlap")
    return (
        _with_overlap(docs, benchmark, rules, overlap_col)
        .filter(~F.col(overlap_col)["contaminated"])
        .drop(overlap_col)
    )
