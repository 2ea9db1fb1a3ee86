"""Rule-based quality checks, using only Spark SQL expressions.

Each document is first checked for internal repetition. Lines are then compared across documents from
the same host to remove boilerplate, such as menus and legal notices. Documents with too little text
remaining are rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.columns import (
    text_digest,
    let,
    join_lookup_table,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from fareloom.operators.joins import join_by_key
from fareloom.sources.scratch import materialize, scratch_folder

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
NOT_LETTERS = r"[^\p{L}\p{M}]+"
NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality checks.

    A text fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated trigrams.

    A line is removed if it appears in more than ``max_line_documents`` of a host's documents. To cover
    small hosts, it is also removed if it appears in at least ``min_line_documents`` documents and those
    make up more than ``max_line_share`` of the host's documents.

    A document with removed lines is flagged as depleted if less than ``min_kept_share`` of its characters,
    or fewer than ``min_kept_chars``, remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    min_line_documents: int = 4
    max_line_share: float = 0.5
    min_kept_share: float = 0.4
    min_kept_chars: int = 100


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(F.get(sorted_values, index - 1))) | (
                key(item) == key(F.get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted as packed 64-bit integers, with a hash in the high 32 bits and the start index
    in the low 32. Only those with matching hashes are then compared as strings, which keeps the count
    exact and the cost low for long texts.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.slice(words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0)))
    packed_ngrams = F.transform(
        starts,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start
        ),
    )
    candidates = F.transform(
        _filter_duplicates_by_key(
            packed_ngrams, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    repeated = _filter_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )
    covered_indices = F.transform(
        repeated,
        lambda ngram: F.array(
            *(ngram["start"] + offset for offset in range(NGRAM_SIZE))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def text_measures(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), compute_metrics)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per line and hash each line.

    The hash ignores case, digits, whitespace and punctuation, and is null for lines without letters.
    """
    lines = texts.select(
        "host", "digest", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    letters = F.lower(F.regexp_replace("line", NOT_LETTERS, ""))
    line_hash = let(
        letters, lambda normalized: F.when(normalized != "", F.xxhash64(normalized))
    )
    return lines.select(
        "host",
        "digest",
        "number",
        F.length("line").alias("chars"),
        line_hash.alias("line_hash"),
    )


def _frequent_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines whose document frequency within their host exceeds the thresholds.

    A distinct count includes the counted value in its first shuffle key and then sums partial counts,
    so neither a very large host nor a line present in every document causes partition skew.
    """
    doc_count = F.count_distinct("digest")
    host_counts = (
        lines.filter(F.col("number") == 0)
        .groupBy("host")
        .agg(doc_count.alias("of_host"))
    )
    line_counts = (
        lines.filter(F.col("line_hash").isNotNull())
        .groupBy("host", "line_hash")
        .agg(doc_count.alias("having"))
    )
    exceeds_max_docs = F.col("having") > rules.max_line_documents
    meets_min_docs = F.col("having") >= rules.min_line_documents
    candidates = join_by_key(
        line_counts.filter(exceeds_max_docs | meets_min_docs), host_counts, ["host"]
    )
    exceeds_max_share = meets_min_docs & (
        F.col("having") > rules.max_line_share * F.col("of_host")
    )
    return candidates.filter(exceeds_max_docs | exceeds_max_share).select(
        "host", "line_hash"
    )


def _lines_to_remove(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Collect the numbers and lengths of boilerplate lines for each affected host and text digest.

    Each collected array is bounded by the line count of its text.
    """
    with scratch_folder(texts.sparkSession) as folder:
        lines = materialize(_hash_lines(texts), folder)
        frequent = materialize(_frequent_lines(lines, rules), folder)
        boilerplate = join_lookup_table(
            lines.filter(F.col("line_hash").isNotNull()),
            frequent,
            ["host", "line_hash"],
            "left_semi",
        )
        by_text = boilerplate.groupBy("host", "digest")
        return materialize(
            by_text.agg(F.collect_set(F.struct("number", "chars")).alias("removed"))
        )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add text metrics, cleaned text and quality flags, overwriting columns of the same names.

    Adds the ``text_measures`` fields and ``base_failed``, all computed on the original text, followed by
    ``n_removed_lines``, ``clean_text``, ``depleted`` and ``kept``, which is true when neither ``base_failed``
    nor ``depleted`` is. No text is shuffled unless ``text`` or ``clean_text`` is selected.

    Rows with the same host and text count as one document, so duplicates do not inflate line frequencies;
    every duplicate is returned with the same result. A count equal to a threshold is within the limit.
    Null hosts are grouped as one host. Null text is treated as empty, so it has no words and fails.
    Texts are never truncated. Empty input produces empty output.
    """
    host_key, digest_key, removed_column = (
        temp_column_name(docs, stem) for stem in ("host", "digest", "removed")
    )
    text = text_or_empty(text_column)
    keyed = docs.withColumns(
        {
            host_key: F.col(host_column).cast("string"),
            digest_key: text_digest(text_column),
        }
    )
    boilerplate = _lines_to_remove(
        keyed.select(host_key, digest_key, text).toDF("host", "digest", "text"), rules
    )

    size_column = temp_column_name(docs, "size")
    with_metrics = with_struct_fields(
        keyed.withColumn(size_column, F.length(text)), text_measures(text)
    )
    joined = join_by_key(
        with_metrics,
        boilerplate.toDF(host_key, digest_key, removed_column),
        [host_key, digest_key],
    )

    removed_lines = F.col(removed_column)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    kept_chars = F.aggregate(
        removed_lines, F.col(size_column), lambda acc, line: acc - line["chars"] - 1
    )
    depleted = removed_lines.isNotNull() & (
        (kept_chars < rules.min_kept_share * F.col(size_column))
        | (kept_chars < rules.min_kept_chars)
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines["number"]
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    result_columns = {
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "bigint"
        ),
        "clean_text": F.when(removed_lines.isNull(), text).otherwise(
            let(F.split(text, "\n"), remove_boilerplate)
        ),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(result_columns).drop(
        host_key, digest_key, removed_column, size_column
    )
