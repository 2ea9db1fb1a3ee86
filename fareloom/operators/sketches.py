"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import month_start
from fareloom.schema import ROUTE, ROUTE_CLASS, TRIP

# A sketch with 2^14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
LOG_SKETCH_ENTRIES = 14
SKETCH_COLUMNS = ("routes", "trips")
TASKS_PER_MERGE = 1000


def fare_quartiles(observations: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Compute the exact min and max price and approximate quartiles per route and class."""
    # The sketch's rank error can be up to 2 / accuracy.
    quartiles = F.percentile_approx(
        "price", [0.25, 0.5, 0.75], math.ceil(2 / rank_error)
    )
    return (
        observations.filter((F.col("price") > 0) & all_not_null(*ROUTE_CLASS))
        .groupBy(*ROUTE_CLASS)
        .agg(
            F.count("*").alias("observations"),
            F.min("price").alias("min_price"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(["q1_price", "median_price", "q3_price"])
            ),
            F.max("price").alias("max_price"),
        )
    )


def build_monthly_trip_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and theta sketches of routes and trips per departure month.

    A theta sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    """
    return (
        observations.filter(all_not_null(*TRIP))
        .groupBy(month_start().alias("month_start"), _merge_group_id())
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*ROUTE), LOG_SKETCH_ENTRIES).alias("routes"),
            F.theta_sketch_agg(F.xxhash64(*TRIP), LOG_SKETCH_ENTRIES).alias("trips"),
        )
        .transform(_merge_sketches, "month_start")
    )


def distinct_trips_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts for each month, each year and 'all'."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    merged = _merge_sketches(
        sketches.withColumn("period_label", F.explode(periods)), "period_label"
    )
    estimates = (
        F.theta_sketch_estimate(name).alias(f"approx_{name}") for name in SKETCH_COLUMNS
    )
    return merged.select("period_label", "row_count", *estimates)


def find_frequent_routes(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every route with at least ``min_share`` of the requests, and none with less than half of that.

    A frequent-items sketch with ``20 / min_share`` counters has an error below ``min_share / 5``, so a
    threshold halfway between the two bounds satisfies both, in one pass and regardless of row order.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.struct(*ROUTE)), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    summary = (
        requests.filter(all_not_null(*ROUTE))
        .groupBy(_merge_group_id())
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("requests"))
        # Group by a constant so empty input yields no rows; a global aggregate would fail merging zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
            F.sum("requests").alias("total_requests"),
        )
    )
    return (
        summary.select(F.inline("top"), "total_requests")
        .filter(F.col("count") >= F.col("total_requests") * (0.75 * min_share))
        .withColumn("route", F.from_json("item", "origin string, destination string"))
        .select("route.*", F.col("count").alias("approx_requests"), "total_requests")
    )


def _merge_group_id() -> Column:
    """Bucket partitions for a two-stage merge, so no single task has to merge every task's sketches."""
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("task_group")


def _merge_sketches(sketches: DataFrame, by: str) -> DataFrame:
    unions = (
        F.theta_union_agg(name, LOG_SKETCH_ENTRIES).alias(name)
        for name in SKETCH_COLUMNS
    )
    return sketches.groupBy(by).agg(F.sum("row_count").alias("row_count"), *unions)
