"""Handle data skew by isolating the few groups that are too large for a single task.

Per-group processing is cheapest when each group is shuffled once to a single task, which then
deduplicates, aggregates and ranks locally. That is only safe for groups of bounded size, so large
groups use a more expensive plan that distributes them across all tasks. Both plans are exact.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.operators.joins import join_by_key, union_batches

GROUP = "_group"
LARGE_GROUP_SETTING = "spark.fareloom.largeGroupRows"
TASK_ROWS_SETTING = "spark.fareloom.taskRows"
TASK_ROWS = 250_000
TRIVIAL_GROUP_ROWS = 500
MAX_LISTED_GROUPS = 10_000


@dataclass(frozen=True)
class Groups:
    """Rows split into ``small`` groups, repartitioned by group, and ``large`` groups, left unshuffled.

    Both have a hash column prepended to their ``key``. Aggregates and windows on that key need no
    further shuffle of the small groups, and sort on a number instead of on strings.
    """

    small: DataFrame
    large: DataFrame
    key: Sequence[str]
    large_count: int

    def join_large(self, rows: DataFrame, group_summary: DataFrame) -> DataFrame:
        """Join large-group rows to a one-row-per-group summary, broadcasting it if it is known to be small."""
        can_broadcast = self.large_count < MAX_LISTED_GROUPS
        return join_by_key(
            rows,
            F.broadcast(group_summary) if can_broadcast else group_summary,
            self.key,
        )


def get_max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def repartition_by_row_count(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Partition ``count`` rows by key, into so many tasks that each gets at most about ``spark.fareloom.taskRows``.

    Adaptive execution merges the partitions of an aggregate or a window but never divides them, so with
    the session's number of partitions the memory of a task would grow with the input.
    """
    min_partitions = math.ceil(count / get_max_rows_per_task(rows.sparkSession))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores * math.ceil(min_partitions / cores), *key)
        if min_partitions > 1
        else rows.repartition(*key)
    )


def split_by_group_size(rows: DataFrame, key: Sequence[str]) -> Groups:
    """Split rows into small and large groups, sizing them in one job that shuffles only counts.

    A group is large if its row count exceeds the average per shuffle partition or
    ``spark.fareloom.largeGroupRows``, which defaults to the per-task row limit. If there are too many large
    groups to collect, all are treated as large. The small groups' total row count sets their partition count.
    """
    rows = rows.withColumn(GROUP, F.xxhash64(*key))
    is_large, large_count, small_row_count = _find_large_groups(rows)
    small = repartition_by_row_count(rows.filter(~is_large), small_row_count, GROUP)
    return Groups(small, rows.filter(is_large), (GROUP, *key), large_count)


def distinct_with_group_totals(
    rows: DataFrame, key: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Deduplicate rows and add the named aggregates, computed over each group's distinct rows."""
    groups = split_by_group_size(rows, key)
    group_window = Window.partitionBy(*groups.key)
    small = groups.small.distinct().withColumns(
        {name: agg.over(group_window) for name, agg in aggregates.items()}
    )
    large = groups.large.distinct()
    summary = large.groupBy(*groups.key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return small.unionByName(groups.join_large(large, summary)).drop(GROUP)


def aggregate_in_bounded_tasks(
    rows: DataFrame,
    key: Sequence[str],
    coarse_key: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by a high-cardinality ``key`` that is nearly unique per row.

    Skew is detected on ``coarse_key``, which must be determined by ``key`` and have much lower cardinality. Large
    groups, such as many duplicates of one row, are pre-aggregated before the shuffle; the rest are aggregated after it.
    """
    rows = rows.withColumn(GROUP, F.xxhash64(*coarse_key))
    is_large, large_count, small_row_count = _find_large_groups(rows)
    # Spark optimizes away constant grouping columns, which would cause another shuffle. A hash of the key is retained.
    small = rows.filter(~is_large).withColumn(GROUP, F.xxhash64(*key))
    subsets = [repartition_by_row_count(small, small_row_count, GROUP)]
    if large_count:
        subsets.append(rows.filter(is_large))
    return union_batches(
        subset.groupBy(GROUP, *key).agg(*aggregates).drop(GROUP) for subset in subsets
    )


def _find_large_groups(rows: DataFrame) -> tuple[Column, int, int]:
    """Return a large-group predicate on ``GROUP``, the number of large groups and the remaining row count."""
    conf = rows.sparkSession.conf
    group_sizes = rows.groupBy(GROUP).count()
    total_rows = group_sizes.agg(F.sum("count")).scalar()
    avg_partition_rows = total_rows / int(conf.get("spark.sql.shuffle.partitions"))
    max_group_rows = int(
        conf.get(LARGE_GROUP_SETTING, str(get_max_rows_per_task(rows.sparkSession)))
    )
    threshold = F.least(
        F.greatest(avg_partition_rows, F.lit(TRIVIAL_GROUP_ROWS)), F.lit(max_group_rows)
    )
    large_groups = group_sizes.filter(F.col("count") > threshold).limit(
        MAX_LISTED_GROUPS
    )
    summary = large_groups.agg(
        F.collect_list(GROUP).alias("groups"),
        F.zeroifnull(F.sum("count")).alias("rows"),
    )
    [(large_group_ids, small_row_count)] = summary.select(
        "groups", F.zeroifnull(total_rows) - F.col("rows")
    ).collect()
    is_large = (
        F.col(GROUP).isin(large_group_ids)
        if len(large_group_ids) < MAX_LISTED_GROUPS
        else F.lit(True)
    )
    return is_large, len(large_group_ids), small_row_count
