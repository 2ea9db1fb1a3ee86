"""Price trends by departure date, booking date and holiday.

Observations are aggregated to days, months or horizons before any window is applied, so window
partition size is bounded by the date range regardless of a route's data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null, is_valid_fare_class
from fareloom.functions.dates import lead_days, month_start, nearest_horizon
from fareloom.functions.money import lower_median, mean_from_sum, rounded_mean
from fareloom.operators.history import (
    daily_min_prices,
    is_dated_observation,
    is_valid_observation,
    monthly_averages,
    pooled_mean,
    aggregate_price_totals,
    get_price_history,
)
from fareloom.operators.holidays import enrich_holidays, with_holiday_offset
from fareloom.operators.ordered import is_lower_median, with_price_ranks
from fareloom.operators.skew import split_by_group_size
from fareloom.schema import (
    FARE_COLUMNS,
    FARES,
    MONEY,
    ROUTE,
    ROUTE_CLASS,
    ROUTE_CLASS_MONTH,
    ROUTE_DATE,
    TRIP,
)
from fareloom.sources.lookups import Lookups


def lowest_fares_by_class(observations: DataFrame) -> DataFrame:
    """Pivot to one row per route and date with each class's lowest price and the business-to-economy ratio."""
    fare_class = F.col("fare_class")
    price = F.col("price")
    min_fares = (
        F.min(F.when(fare_class == name, price)).alias(fare)
        for name, fare in FARE_COLUMNS.items()
    )
    pivoted = (
        observations.filter(is_valid_observation() & is_valid_fare_class())
        .groupBy(*ROUTE_DATE)
        .agg(*min_fares)
    )
    return pivoted.withColumns(
        {
            "classes_offered": sum(F.isnotnull(fare).cast("int") for fare in FARES),
            "business_multiple": F.col("business").cast("double")
            / F.col("economy").cast("double"),
        }
    )


def find_cheapest_days(observations: DataFrame, days_per_month: int = 3) -> DataFrame:
    """Return the cheapest departure days per route, class and month, breaking ties by earliest date."""
    price_window = Window.partitionBy(*ROUTE_CLASS_MONTH).orderBy(
        "lowest_price", "departure_date"
    )
    return (
        daily_min_prices(observations)
        .withColumn("month_start", month_start())
        .select(
            *ROUTE_CLASS_MONTH,
            F.row_number().over(price_window).alias("price_rank"),
            "departure_date",
            "lowest_price",
        )
        .filter(F.col("price_rank") <= days_per_month)
    )


def rolling_min_price_averages(observations: DataFrame) -> DataFrame:
    """Return the daily minimum price with its rolling averages over 7 and 28 calendar days."""
    day_window = Window.partitionBy(*ROUTE_CLASS).orderBy("day")
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    min_price = F.col("lowest_price")
    return (
        daily_min_prices(observations)
        .withColumn("day", F.unix_date("departure_date"))
        .select(
            *ROUTE_CLASS,
            "departure_date",
            min_price,
            F.avg(min_price.cast("double")).over(window_7d).alias("avg_7d"),
            F.avg(min_price.cast("double")).over(window_28d).alias("avg_28d"),
            F.count("*").over(window_28d).cast("int").alias("days_28d"),
            (min_price == F.min(min_price).over(window_28d)).alias("is_28d_low"),
        )
    )


def yearly_comparison(observations: DataFrame, base_year: int = 2019) -> DataFrame:
    """Compare each month's mean price with the same month in its previous recorded year and in ``base_year``."""
    year_window = Window.partitionBy(*ROUTE_CLASS, "dep_month").orderBy("dep_year")
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = F.col("avg_price")
    return monthly_averages(observations).select(
        *ROUTE_CLASS,
        "dep_year",
        "dep_month",
        mean,
        F.lag("dep_year").over(year_window).alias("previous_year"),
        (mean / F.lag(mean).over(year_window)).alias("ratio_to_previous"),
        (
            mean / F.max(F.when(F.col("dep_year") == base_year, mean)).over(full_window)
        ).alias(f"ratio_to_{base_year}"),
    )


def observed_booking_curve(observations: DataFrame) -> DataFrame:
    """Compute the mean and exact median price per route, class and horizon, and flag the cheapest horizon."""
    key = [*ROUTE_CLASS, "horizon_days"]
    bucketed = observations.filter(
        is_dated_observation() & (lead_days() >= 0)
    ).withColumn("horizon_days", nearest_horizon(lead_days()))
    groups = split_by_group_size(
        bucketed.filter(all_not_null(*key)).select("observation_id", *key, "price"), key
    )
    small_group_stats = (
        groups.small.distinct()
        .groupBy(*groups.key)
        .agg(
            F.count("*").alias("observations"),
            F.sum("price").alias("price_total"),
            lower_median("price").cast(MONEY).alias("median_price"),
        )
    )
    large_group_stats = (
        with_price_ranks(
            groups.large.distinct()
            .groupBy(*key, "price")
            .agg(F.count("*").alias("rows")),
            key,
        )
        .groupBy(*key)
        .agg(
            F.sum("rows").alias("observations"),
            F.sum(F.col("price") * F.col("rows")).alias("price_total"),
            F.max(F.when(is_lower_median(), F.col("price"))).alias("median_price"),
        )
    )
    horizon_stats = small_group_stats.select(large_group_stats.columns).union(
        large_group_stats
    )
    horizon_stats = horizon_stats.withColumn(
        "avg_price", rounded_mean(F.col("price_total"), F.col("observations"))
    )
    price_window = Window.partitionBy(*ROUTE_CLASS).orderBy("avg_price", "horizon_days")
    return horizon_stats.select(
        *key,
        "observations",
        "avg_price",
        "median_price",
        (F.row_number().over(price_window) == 1).alias("is_cheapest"),
        (F.col("avg_price") - F.first("avg_price").over(price_window))
        .cast(MONEY)
        .alias("extra_cost"),
    )


def price_validity_periods(observations: DataFrame) -> DataFrame:
    """Collapse each trip's daily minimum prices into constant-price validity periods (SCD Type 2)."""
    daily_prices = (
        observations.filter(is_dated_observation())
        .groupBy(*TRIP, "booking_date")
        .agg(F.min("price").alias("price"))
    )
    day_window = Window.partitionBy(*TRIP).orderBy("booking_date")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": F.lag("price").over(day_window),
            "days_from_here": F.count("*").over(full_window)
            - F.row_number().over(day_window)
            + 1,
        }
    ).filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    return price_changes.select(
        *TRIP,
        F.col("booking_date").alias("valid_from"),
        F.lead("booking_date").over(day_window).alias("valid_to"),
        "price",
        "previous_price",
        (F.col("days_from_here") - F.lead("days_from_here", 1, 0).over(day_window))
        .cast("int")
        .alias("days_observed"),
    )


def holiday_premiums(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the mean ratio of price to the same route and month's non-holiday mean, per holiday and class."""
    daily_totals = enrich_holidays(
        aggregate_price_totals(get_price_history(observations), *TRIP), lookups
    )
    month_window = Window.partitionBy(*ROUTE_CLASS_MONTH)
    non_holiday_totals = [
        F.sum(F.when(F.isnull("holiday_name"), F.col(name))).over(month_window)
        for name in ("price_total", "observations")
    ]
    return (
        daily_totals.withColumn("month_start", month_start())
        .withColumn("ordinary_mean", mean_from_sum(*non_holiday_totals))
        .filter(all_not_null("holiday_name", "ordinary_mean"))
        .groupBy("holiday_name", "fare_class")
        .agg(
            F.sum("observations").alias("observations"),
            F.count_distinct(*ROUTE).alias("routes"),
            (
                F.sum(F.col("price_total") / F.col("ordinary_mean"))
                / F.sum("observations")
            ).alias("price_ratio"),
        )
    )


def holiday_proximity(
    observations: DataFrame, lookups: Lookups, max_offset_days: int = 7
) -> DataFrame:
    """Compute the mean ratio of price to its monthly mean, per class and day offset from the nearest holiday."""
    daily_totals = aggregate_price_totals(
        get_price_history(observations), *TRIP
    ).withColumn("month_start", month_start())
    ratios = daily_totals.withColumn(
        "ratio_total", F.col("price_total") / pooled_mean(*ROUTE_CLASS_MONTH)
    )
    return (
        with_holiday_offset(ratios, lookups, max_offset_days)
        .groupBy("fare_class", "offset_days")
        .agg(
            F.sum("observations").alias("observations"),
            (F.sum("ratio_total") / F.sum("observations")).alias("price_ratio"),
        )
    )
