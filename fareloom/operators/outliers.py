"""Detect price outliers (mistake fares) and compute base prices that are robust to them."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import month_start
from fareloom.functions.money import lower_median, price_to_cents
from fareloom.operators.history import filter_valid_observations
from fareloom.operators.joins import broadcast_if_small, join_by_key, union_batches
from fareloom.operators.ordered import histogram_median
from fareloom.operators.skew import split_by_group_size
from fareloom.schema import MONEY, ROUTE_CLASS, ROUTE_CLASS_MONTH
from fareloom.sources.scratch import materialize, scratch_folder

# Number of distinct prices collected from each tail of a group in one trimming pass.
TAIL_SIZE = 1000
_TRIM_RESULT_SCHEMA = "settled boolean, steps int, lowest bigint, highest bigint, kept_rows bigint, base_price double"
_TRIMMED_GROUP_COLUMNS = (
    *ROUTE_CLASS,
    "group_rows",
    "kept_rows",
    "rounds",
    "base_price",
)


def find_median_outliers(
    observations: DataFrame,
    min_rows: int = 8,
    mad_threshold: int = 6,
    min_relative_deviation: float = 0.5,
) -> DataFrame:
    """Find price outliers relative to the exact median of their route, class and month.

    An outlier differs from the median by more than ``mad_threshold`` times the median absolute deviation
    (MAD), and by more than ``min_relative_deviation`` times the median itself. The second condition
    prevents false positives in months with nearly identical prices.
    """
    df = (
        filter_valid_observations(observations)
        .withColumn("month_start", month_start())
        .where(all_not_null("month_start"))
    )
    groups = split_by_group_size(
        df.select("observation_id", *ROUTE_CLASS_MONTH, "price"), ROUTE_CLASS_MONTH
    )
    key = groups.key
    abs_deviation = F.abs(F.col("price") - F.col("median_price")).cast(MONEY)

    month_window = Window.partitionBy(*key)
    small_groups = (
        groups.small.distinct()
        .withColumn("key_rows", F.count("*").over(month_window))
        .withColumn(
            "median_price", lower_median("price").over(month_window).cast(MONEY)
        )
        .withColumn("median_deviation", abs_deviation)
        .withColumn(
            "median_deviation",
            lower_median("median_deviation").over(month_window).cast(MONEY),
        )
    )

    large_groups = groups.large.distinct()
    price_histogram = large_groups.groupBy(*key, "price").agg(
        F.count("*").alias("rows")
    )
    medians = histogram_median(price_histogram, key, "price").select(
        *key, F.col("price").alias("median_price")
    )
    deviations = (
        groups.join_large(price_histogram, medians)
        .withColumn("median_deviation", abs_deviation)
        .drop("price")
    )
    large_groups = groups.join_large(
        large_groups, histogram_median(deviations, key, "median_deviation")
    )

    min_ratio = F.lit(min_relative_deviation).cast("decimal(10,6)")
    is_outlier = (abs_deviation > F.col("median_deviation") * mad_threshold) & (
        abs_deviation > F.col("median_price") * min_ratio
    )
    direction = F.when(F.col("price") < F.col("median_price"), "low").otherwise("high")
    return (
        small_groups.unionByName(large_groups)
        .where((F.col("key_rows") >= min_rows) & is_outlier)
        .select(
            "observation_id",
            "price",
            "median_price",
            "median_deviation",
            direction.alias("direction"),
        )
    )


def compute_trimmed_means(
    observations: DataFrame, num_stddevs: int = 3, tail_prices: int = TAIL_SIZE
) -> DataFrame:
    """Compute the mean price per route and class, removing outliers until convergence (sigma clipping).

    An outlier lies more than ``num_stddevs`` standard deviations from the mean of the remaining prices.
    A small group is trimmed within one task, and a large one in passes over its histogram.
    """
    df = filter_valid_observations(observations).select(
        "observation_id", *ROUTE_CLASS, price_to_cents(F.col("price")).alias("cents")
    )
    groups = split_by_group_size(df, ROUTE_CLASS)

    @F.pandas_udf(_TRIM_RESULT_SCHEMA)
    def trim_udf(price_lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_trim_prices(num_stddevs, prices) for prices in price_lists]
        )

    trimmed = (
        groups.small.distinct()
        .groupBy(*groups.key)
        .agg(F.count("*").alias("group_rows"), F.collect_list("cents").alias("prices"))
        .select(*ROUTE_CLASS, "group_rows", trim_udf("prices").alias("trimmed"))
        .select("*", "trimmed.*", F.col("trimmed.steps").alias("rounds"))
        .select(*_TRIMMED_GROUP_COLUMNS)
    )
    if groups.large_count:
        trimmed = trimmed.union(
            _trim_in_passes(groups.large.distinct(), num_stddevs, tail_prices)
        )
    dropped_count = (F.col("group_rows") - F.col("kept_rows")).alias("dropped_rows")
    return trimmed.select(
        *ROUTE_CLASS, "kept_rows", dropped_count, "rounds", "base_price"
    )


def _trim_in_passes(df: DataFrame, num_stddevs: int, tail_prices: int) -> DataFrame:
    """Trim outliers from groups of any size.

    Trimming only removes prices from the two tails. Each pass therefore computes a group's count, sum
    and sum of squares plus a bounded slice of each tail, which is enough to run many iterations
    exactly. Only a group that exhausts a tail needs another pass.
    """
    histogram = (
        df.groupBy(*ROUTE_CLASS, "cents")
        .agg(F.count("*").alias("rows"))
        .withColumns({"rounds": F.lit(0), "group_rows": F.lit(None).cast("bigint")})
    )
    converged_batches = []
    with scratch_folder(df.sparkSession) as scratch_dir:
        while True:
            histogram = materialize(histogram, scratch_dir)
            trimmed = materialize(
                _run_trim_pass(histogram, num_stddevs, tail_prices), scratch_dir
            )
            converged_batches.append(
                trimmed.where("settled").select(*_TRIMMED_GROUP_COLUMNS)
            )
            pending_bounds = trimmed.where(~F.col("settled")).select(
                *ROUTE_CLASS, "rounds", "group_rows", "lowest", "highest"
            )
            if pending_bounds.isEmpty():
                return materialize(union_batches(converged_batches))
            prices = histogram.select(*ROUTE_CLASS, "cents", "rows")
            pending_prices = join_by_key(
                prices, broadcast_if_small(pending_bounds), ROUTE_CLASS, "inner"
            )
            histogram = pending_prices.where("cents BETWEEN lowest AND highest")


def _run_trim_pass(
    histogram: DataFrame, num_stddevs: int, tail_prices: int
) -> DataFrame:
    cents = F.col("cents").cast("decimal(12,0)")
    counts = F.col("rows").cast("decimal(14,0)")
    moments = histogram.groupBy(*ROUTE_CLASS).agg(
        F.sum("rows").alias("size"),
        F.sum(cents * counts).alias("total"),
        F.sum(cents * cents * counts).alias("squares"),
        F.max("rounds").alias("rounds"),
        F.coalesce(F.max("group_rows"), F.sum("rows")).alias("group_rows"),
    )
    # Spark applies the row-number limit in each task before the shuffle, so a large group is never fully sorted.
    tail_window = Window.partitionBy(*ROUTE_CLASS, "side").orderBy(
        F.col("cents") * F.col("side")
    )
    ranked = histogram.withColumn("side", F.explode(F.lit([1, -1]))).withColumn(
        "place", F.row_number().over(tail_window)
    )
    low_tail, high_tail = (
        F.sort_array(
            F.collect_list(F.when(F.col("side") == side, F.struct("cents", "rows"))),
            asc=side == 1,
        )
        for side in (1, -1)
    )
    tails = (
        ranked.where(F.col("place") <= tail_prices)
        .groupBy(*ROUTE_CLASS)
        .agg(low_tail.alias("low"), high_tail.alias("high"))
    )

    @F.pandas_udf(_TRIM_RESULT_SCHEMA)
    def trim_udf(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_trim_group(num_stddevs, *group) for group in zip(*columns)]
        )

    trimmed = trim_udf(
        "size", "total", "squares", "low.cents", "low.rows", "high.cents", "high.rows"
    )
    return (
        moments.join(tails, list(ROUTE_CLASS))
        .select(*ROUTE_CLASS, "rounds", "group_rows", trimmed.alias("trimmed"))
        .select(
            *ROUTE_CLASS,
            (F.col("rounds") + F.col("trimmed.steps")).alias("rounds"),
            "group_rows",
            "trimmed.*"
        )
    )


def _trim_prices(num_stddevs: int, prices: np.ndarray) -> dict:
    cents, counts = np.unique(prices, return_counts=True)
    exact_cents = cents.astype(object)
    return _trim_group(
        num_stddevs,
        len(prices),
        exact_cents @ counts,
        exact_cents**2 @ counts,
        cents,
        counts,
        cents[::-1],
        counts[::-1],
    )


def _trim_group(
    num_stddevs: int,
    size: int,
    total: int,
    sum_squares: int,
    low_cents: np.ndarray,
    low_counts: np.ndarray,
    high_cents: np.ndarray,
    high_counts: np.ndarray,
) -> dict:
    """Trim one group until it converges or exhausts a tail. Tails list prices and counts, most extreme first.

    A price is retained if ``|size * price - total|`` is at most ``scaled_threshold``. Scaling the threshold
    by ``size`` keeps the arithmetic in integers, so rounding never drops a price exactly on the boundary.
    """
    size = int(size)
    total = int(total)
    sum_squares = int(sum_squares)
    lower_bound = int(low_cents[0])
    upper_bound = int(high_cents[0])
    iterations = 0
    while True:
        scaled_threshold = math.isqrt(num_stddevs**2 * (size * sum_squares - total**2))
        new_lower = max(lower_bound, -((scaled_threshold - total) // size))
        new_upper = min(upper_bound, (total + scaled_threshold) // size)
        too_low = (lower_bound <= low_cents) & (low_cents < new_lower)
        too_high = (new_upper < high_cents) & (high_cents <= upper_bound)
        lower_bound, upper_bound = new_lower, new_upper
        converged = not (too_low.any() or too_high.any())
        iterations += not converged
        if converged or too_low[-1] or too_high[-1]:
            state = {
                "settled": converged,
                "steps": iterations,
                "lowest": lower_bound,
                "highest": upper_bound,
            }
            return state | {"kept_rows": size, "base_price": total / (size * 100)}
        for cents, counts in (
            (low_cents[too_low], low_counts[too_low]),
            (high_cents[too_high], high_counts[too_high]),
        ):
            for price, count in zip(cents.tolist(), counts.tolist()):
                size = size - count
                total = total - count * price
                sum_squares = sum_squares - count * price * price
