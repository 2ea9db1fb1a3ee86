"""Skew-resistant joins and set operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For a table on disk this applies to the compressed size, which can be far smaller than the in-memory size.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 250_000
COPIES_PER_CHUNK = 1000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within the limit.

    A larger lookup, or one of unknown size, falls back to a shuffle join, which adaptive query
    execution (AQE) still converts to a broadcast join if the runtime size allows it.
    """
    size_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return F.broadcast(lookup) if size_bytes <= BROADCAST_LIMIT_BYTES else lookup


def broadcast_by_row_count(lookup: DataFrame) -> DataFrame:
    """Count a narrow lookup's rows and hint a broadcast join if within the limit, else a sort-merge join.

    Use this when the size estimate is unreliable: it ignores rows generated by ``explode``, and repeated
    keys compress very well. Spark relies on the same estimate, so the join strategy is always set explicitly.
    """
    return (
        F.broadcast(lookup)
        if lookup.count() <= BROADCAST_LIMIT_ROWS
        else lookup.hint("merge")
    )


def join_by_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, using null-safe equality.

    AQE splits a skewed partition only when both join inputs come directly from a shuffle.
    An aggregate joined on its own grouping key does not, which would leave a hot route
    in one task. The null-safe comparison forces a separate shuffle of the lookup, so hot keys are
    split, and the lookup is broadcast only when its runtime size is small.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join_by_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup``."""
    return join_by_key(rows, lookup.select(*key).distinct(), key, "left_anti")


def semi_join_by_key(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup``. A small materialized lookup is broadcast to avoid a shuffle."""
    return join_by_key(rows, broadcast_if_small(lookup.select(*key)), key, "left_semi")


def find_mismatched_keys(
    rows: DataFrame, copy: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose row count or checksum differs in ``copy``. Only per-key totals are shuffled."""
    # Hashing skips nulls, so hash nested values as JSON and add null flags to detect values shifted between columns.
    values = (
        F.to_json(name) if "<" in dtype else F.col(name) for name, dtype in rows.dtypes
    )
    checksum = F.shiftright(F.xxhash64(*values, *map(F.isnull, rows.columns)), 24).cast(
        "decimal(13,0)"
    )
    signed_inputs = (
        df.select(*key, F.lit(sign), checksum * sign)
        for df, sign in ((rows, 1), (copy, -1))
    )
    grouped = union_batches(
        df.toDF(*key, "_rows", "_checksum") for df in signed_inputs
    ).groupBy(*key)
    is_mismatch = (F.sum("_rows") != 0) | (F.sum("_checksum") != 0)
    return grouped.agg(is_mismatch.alias("_differs")).filter("_differs").select(*key)


def find_missing_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows missing from ``existing``, accounting for duplicates.

    Equivalent to ``exceptAll``, but a heavily duplicated row is expanded in
    chunks across tasks rather than in one task's memory.
    """
    columns = rows.columns
    signed_rows = rows.withColumn("_copies", F.lit(1)).union(
        existing.select(*columns, F.lit(-1))
    )
    missing_counts = (
        signed_rows.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter(F.col("_copies") > 0)
    )
    remaining_copies = F.explode(
        F.sequence("_copies", F.lit(1), F.lit(-COPIES_PER_CHUNK))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = missing_counts.withColumn("_copies", remaining_copies).repartition(
        num_partitions, *columns, "_copies"
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_copies", F.lit(COPIES_PER_CHUNK)))
    )
    return chunks.withColumn("_copies", copy_index).select(*columns)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
