"""Order-dependent operators that avoid sorting an unbounded group in one task.

A window partitioned by route puts the busiest route into a single task. These operators
pre-aggregate each group, or split it into blocks, so that every window covers a bounded number of rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareloom.operators.joins import join_by_key
from fareloom.operators.skew import split_by_group_size
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize

# A band holds at most 10,000 distinct prices in cents.
PRICE_BAND_WIDTH = 100


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any aliased aggregates in ``extra_aggs``."""
    return _extreme_per_key(F.min, rows, key, order, extra_aggs)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any aliased aggregates in ``extra_aggs``."""
    return _extreme_per_key(F.max, rows, key, order, extra_aggs)


def in_even_blocks(
    rows: DataFrame, order: Sequence[str], folder: StoragePath
) -> DataFrame:
    """Range-partition the rows by ``order`` into blocks of roughly equal size, identified by ``_block``.

    Range boundaries are sampled, so the result is materialized to keep the blocks stable across reads.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        rows.repartitionByRange(num_partitions, *order).withColumn(
            "_block", F.spark_partition_id()
        ),
        folder,
    )


def distinct_with_preceding_max(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    folder: StoragePath,
) -> DataFrame:
    """Deduplicate rows and add the maximum ``value`` over each key's preceding rows (null for the first)."""
    return _distinct_with_running_aggregate(
        rows, key, order, F.col(value), F.max, F.greatest, name, folder
    )


def distinct_with_positions(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], folder: StoragePath
) -> DataFrame:
    """Deduplicate rows and add a zero-based ``position`` within each key."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    numbered = _distinct_with_running_aggregate(
        rows, key, order, F.lit(1), F.sum, null_safe_add, "position", folder
    )
    return numbered.fillna(0, "position")


def with_price_ranks(
    histogram: DataFrame, key: Sequence[str], price: str = "price"
) -> DataFrame:
    """Add ``rows_below`` and ``key_rows`` to a histogram with a ``rows`` count per key and price.

    The running sum is computed within price bands and then across them, so neither window grows
    with the number of observations. Keys and prices must not be null.
    """
    band = F.floor(F.col(price).cast("double") / PRICE_BAND_WIDTH)
    # A non-nullable band stops Spark from adding a filter to one side of the join, so the histogram is computed once.
    banded = histogram.withColumn("_band", F.coalesce(band, F.lit(0)))
    band_offsets = (
        banded.groupBy(*key, "_band")
        .agg(F.sum("rows").alias("rows"))
        .select(
            *key,
            "_band",
            F.sum("rows")
            .over(_preceding_rows_window(key, ["_band"]))
            .alias("_below_band"),
            F.sum("rows").over(Window.partitionBy(*key)).alias("key_rows"),
        )
    )
    rows_below_in_band = F.sum("rows").over(
        _preceding_rows_window([*key, "_band"], [price])
    )
    return (
        banded.join(band_offsets, [*key, "_band"], "left")
        .withColumn(
            "rows_below",
            F.coalesce("_below_band", F.lit(0))
            + F.coalesce(rows_below_in_band, F.lit(0)),
        )
        .drop("_band", "_below_band")
    )


def is_lower_median() -> Column:
    """Return a predicate matching each key's lower median price in the output of ``with_price_ranks``."""
    rows_below = F.col("rows_below")
    total_rows = F.col("key_rows")
    return (rows_below * 2 < total_rows) & (
        (rows_below + F.col("rows")) * 2 >= total_rows
    )


def histogram_median(histogram: DataFrame, key: Sequence[str], price: str) -> DataFrame:
    """Return the histogram row containing each key's exact lower median ``price``, with ``key_rows``."""
    return (
        with_price_ranks(histogram, key, price)
        .filter(is_lower_median())
        .drop("rows", "rows_below")
    )


def with_min_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    day: str,
    value: str,
    after: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Add to each probe row the minimum ``value`` among its key's events on or before its day.

    With ``after``, use events on later days instead. Both sides are unioned and aggregated into a
    timeline with one row per key and day, which avoids joining each probe to all of its events
    and bounds each window by the number of days. Events must not have a null key or day.

    Use ``sparse`` when events rarely share a key and day, so pre-aggregating would only add a shuffle.
    Rows are then counted per key first, and only groups too large for one task are pre-aggregated.
    """
    min_as_of_fn = _min_as_of_by_group_size if sparse else _min_as_of_by_day
    return min_as_of_fn(probes, events, key, day, value, after)


def _min_as_of_by_group_size(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    day: str,
    value: str,
    after: bool,
) -> DataFrame:
    """Compute the as-of minimum, sorting small groups' probes and events together in one shuffle to avoid a join."""
    tagged_probes = probes.withColumn("_asked", F.lit(True))
    groups = split_by_group_size(
        events.select(*key, day, value).unionByName(
            tagged_probes, allowMissingColumns=True
        ),
        key,
    )
    # Each probe must sort after exactly the events in its range, so a probe with a null day sorts first.
    order = (
        [F.desc_nulls_first(day), F.desc_nulls_last("_asked")]
        if after
        else [day, "_asked"]
    )
    windowed = groups.small.withColumn(
        value, F.min(value).over(_preceding_rows_window(groups.key, order))
    )
    result = windowed.filter("_asked").select(*probes.columns, value)
    if groups.large_count:
        large_inputs = groups.large.filter("_asked").select(
            *probes.columns
        ), groups.large.filter("_asked IS NULL")
        result = result.unionByName(
            _min_as_of_by_day(*large_inputs, key, day, value, after)
        )
    return result


def _min_as_of_by_day(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    day: str,
    value: str,
    after: bool,
) -> DataFrame:
    tagged_probes = probes.filter(F.col(day).isNotNull()).select(
        *key, day, F.lit(True).alias("_asked")
    )
    combined = events.select(*key, day, value).unionByName(
        tagged_probes, allowMissingColumns=True
    )
    timeline = _aggregate_by_sorting(
        combined,
        [*key, day],
        F.min(value).alias(value),
        F.max("_asked").alias("_asked"),
    )
    if after:
        window = _preceding_rows_window(key, [F.desc(day)])
    else:
        window = (
            Window.partitionBy(*key)
            .orderBy(day)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    running_min = (
        timeline.withColumn(value, F.min(value).over(window))
        .filter("_asked")
        .drop("_asked")
    )
    return join_by_key(probes, running_min, [*key, day])


def _distinct_with_running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
    name: str,
    folder: StoragePath,
) -> DataFrame:
    """Deduplicate rows and add a running aggregate over each key's preceding rows. Keys must not be null.

    Large groups are split into blocks by row count. Each block is sorted independently, and its running
    aggregate is combined with the aggregate of all preceding blocks.
    """
    groups = split_by_group_size(rows, key)
    result = groups.small.distinct().withColumn(
        name, agg_fn(value).over(_preceding_rows_window(groups.key, order))
    )
    if groups.large_count:
        blocks = in_even_blocks(groups.large.distinct(), [*key, *order], folder)
        block_totals = blocks.groupBy(*key, "_block").agg(
            agg_fn(value).alias("_carried")
        )
        preceding_totals = block_totals.withColumn(
            "_carried",
            agg_fn(F.col("_carried")).over(_preceding_rows_window(key, ["_block"])),
        )
        windowed = blocks.withColumn(
            name, agg_fn(value).over(_preceding_rows_window([*key, "_block"], order))
        )
        large_result = windowed.join(preceding_totals, [*key, "_block"]).withColumn(
            name, combine_fn(F.col("_carried"), F.col(name))
        )
        result = result.unionByName(large_result.drop("_block", "_carried"))
    return result.select(*rows.columns, name)


def _extreme_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Select the first or last row per key with an aggregate, allowing partial aggregation before the shuffle.

    An extra aggregate with the same name as an input column replaces that column.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *order)]
    aggregated = _aggregate_by_sorting(
        rows, key, agg_fn(F.struct(*order, *value_cols)).alias("_row"), *extra_aggs
    )
    top_level_cols = [name for name in aggregated.columns if name != "_row"]
    output_cols = dict.fromkeys([*rows.columns, *top_level_cols])
    return aggregated.select(
        *(name if name in top_level_cols else f"_row.{name}" for name in output_cols)
    )


def _aggregate_by_sorting(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key with a leading hash, so Spark's sort-based struct aggregation compares numbers, not strings."""
    return (
        rows.groupBy(F.xxhash64(*key).alias("_hash"), *key)
        .agg(*aggregates)
        .drop("_hash")
    )


def _preceding_rows_window(
    key: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
