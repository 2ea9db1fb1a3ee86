"""Near-duplicate detection with SimHash, using an inverted index over fingerprint bytes.

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index maps (byte position, byte value) to a posting list of fingerprints. Within a posting list, pairs
with at least ``8 - d`` matching bytes become candidates and are verified by exact Hamming distance.

An oversized posting list is split on an additional byte position rather than truncated. No pairs are
lost, because the ``k``-th matching byte of a near-duplicate pair is among its first ``k + d`` bytes. The work
per fingerprint is therefore bounded regardless of corpus size. Fingerprints are deduplicated before indexing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.llm.batches import group_starts, map_texts, rebatch_by_key
from fareloom.llm.columns import join_lookup_table, temp_column_name, text_or_empty
from fareloom.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from fareloom.operators.joins import union_batches
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize, scratch_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BYTES = 8
POSTING_LIST_SPLIT_THRESHOLD = 512
POSTING_LIST_KEY = ("mask", "bytes")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle forms one shingle; a text with no words gives zero.
    """
    return map_texts(
        lambda: lambda texts: [_fingerprint(doc, shingle_words) for doc in texts],
        "bigint",
        text,
    )


def _build_posting_lists(
    fingerprints: DataFrame,
    max_distance: int,
    split_threshold: int,
    scratch: StoragePath,
) -> DataFrame:
    """Assign fingerprints to posting lists, keyed by a ``mask`` of byte positions and the masked ``bytes``."""
    to_split = fingerprints.select(
        "fingerprint",
        F.lit(0).cast("bigint").alias("mask"),
        F.lit(-1).alias("position"),
    )
    posting_lists = []
    for key_bytes in range(1, FINGERPRINT_BYTES - max_distance + 1):
        positions = F.sequence(
            F.col("position") + 1, F.lit(key_bytes - 1 + max_distance)
        )
        postings = (
            to_split.withColumn("position", F.explode(positions))
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn("bytes", F.expr("fingerprint & mask"))
        )
        # Once the key covers every guaranteed matching byte, a list has at most 256 ** max_distance fingerprints.
        if key_bytes == FINGERPRINT_BYTES - max_distance:
            break
        list_sizes = postings.groupBy(*POSTING_LIST_KEY).count()
        oversized = materialize(
            list_sizes.filter(F.col("count") > split_threshold).select(
                *POSTING_LIST_KEY
            ),
            scratch,
        )
        if oversized.isEmpty():
            break
        posting_lists.append(
            join_lookup_table(postings, oversized, POSTING_LIST_KEY, "left_anti")
        )
        to_split = materialize(
            join_lookup_table(postings, oversized, POSTING_LIST_KEY, "left_semi").drop(
                "bytes"
            ),
            scratch,
        )
    return union_batches([*posting_lists, postings]).drop("position")


def _compare_postings(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each posting list, one offset at a time, and emit edges only for the matches."""
    for batch in rebatch_by_key(batches, POSTING_LIST_KEY):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = np.append(group_starts(batch, POSTING_LIST_KEY), len(fingerprints))
        left = np.arange(len(fingerprints))
        max_offsets = np.repeat(bounds[1:], np.diff(bounds)) - left - 1
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, max_offsets.max() + 1):
            left = left[max_offsets[left] >= offset]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matching_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(
                matching_bytes >= FINGERPRINT_BYTES - max_distance
            )
            verified = left[
                candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
            ]
            pairs.append(fingerprints[np.stack([verified, verified + offset])])
        yield to_star_edges(*np.concatenate(pairs, axis=1))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    split_threshold: int = POSTING_LIST_SPLIT_THRESHOLD,
) -> DataFrame:
    """Map each ``fingerprint`` to ``root``, the smallest fingerprint in its connected component.

    Fingerprints with no distinct neighbour within ``max_distance`` are omitted. Posting lists longer than
    ``split_threshold`` are split; the threshold affects performance, never the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")
    with scratch_folder(fingerprints.sparkSession) as scratch:
        distinct = materialize(fingerprints.select("fingerprint").distinct(), scratch)
        postings = _build_posting_lists(
            distinct, max_distance, split_threshold, scratch
        )
        sorted_postings = postings.repartition(*POSTING_LIST_KEY).sortWithinPartitions(
            *POSTING_LIST_KEY
        )
        edges = sorted_postings.mapInArrow(
            partial(_compare_postings, max_distance=max_distance), EDGE_SCHEMA
        )
        return materialize(
            connected_components(edges, scratch).withColumnRenamed(
                "node", "fingerprint"
            )
        )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Given ``id`` and ``text``, replace the text with its fingerprint and its component's ``root``, size and id."""
    fingerprints = materialize(
        docs.withColumn("fingerprint", fingerprint("text", shingle_words)).drop("text")
    )
    with_roots = join_lookup_table(
        fingerprints, link_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("id").alias("component_id"), F.count("*").alias("component_size")
    )
    duplicate_groups = materialize(groups.filter(F.col("component_size") > 1))
    return join_lookup_table(with_roots, duplicate_groups, ["root"]).withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` and ``component_size``, reading only id and text.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts are never truncated. Null and empty texts have
    fingerprint zero and so form one group. Duplicate rows are all returned, in the same group. Ids do not
    affect grouping; a group whose ids are all null has a null ``component_id``. Empty input gives empty output.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    grouped = _assign_duplicate_groups(texts, shingle_words, max_distance)
    return grouped.select(
        F.col("id").alias(id_column), "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text; if both id and hash are equal, an arbitrary row among them is kept.
    """
    text_hash = F.xxhash64(text_or_empty(text_column))
    texts = docs.select(
        F.col(id_column).alias("id"),
        text_hash.alias("hash"),
        F.col(text_column).alias("text"),
    )
    duplicates = _assign_duplicate_groups(texts, shingle_words, max_distance).filter(
        F.col("component_size") > 1
    )
    duplicates = materialize(
        duplicates.groupBy("root", "component_id", "id", "hash").count()
    )
    by_min_id = duplicates.filter(
        F.col("id").eqNullSafe(F.col("component_id"))
    ).groupBy("root", "id")
    canonical = materialize(
        by_min_id.agg(
            F.min("hash").alias("hash"), F.min_by("count", "hash").alias("count")
        )
    )

    # Canonical rows with a unique key pass straight through. Only those with a repeated key need a window.
    join_key = [temp_column_name(docs, "id"), temp_column_name(docs, "hash")]
    rank = temp_column_name(docs, "rank")
    to_drop = join_lookup_table(
        duplicates, canonical.filter(F.col("count") == 1), ["id", "hash"], "left_anti"
    )
    tied_keys = (
        canonical.filter(F.col("count") > 1).select("id", "hash").toDF(*join_key)
    )
    keyed = docs.withColumns({join_key[0]: F.col(id_column), join_key[1]: text_hash})
    unique_docs = join_lookup_table(
        keyed,
        materialize(to_drop.select("id", "hash").toDF(*join_key)),
        join_key,
        "left_anti",
    )
    if tied_keys.isEmpty():
        return unique_docs.drop(*join_key)
    tied_docs = join_lookup_table(keyed, tied_keys, join_key, "left_semi")
    ranked = tied_docs.withColumn(
        rank, F.row_number().over(Window.partitionBy(*join_key).orderBy(*join_key))
    )
    return unique_docs.union(ranked.filter(F.col(rank) == 1).drop(rank)).drop(*join_key)
