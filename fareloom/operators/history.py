"""Price history and the baseline averages used for labels and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null, is_valid_fare_class
from fareloom.functions.dates import month_start
from fareloom.functions.money import (
    mean_cents,
    mean_from_sum,
    mean_price,
    relative_change,
)
from fareloom.operators.responses import unpivot_fares
from fareloom.operators.skew import distinct_with_group_totals, split_by_group_size
from fareloom.schema import (
    FARES,
    QUOTE_FIELDS,
    ROUTE,
    ROUTE_CLASS,
    ROUTE_CLASS_MONTH,
    ROUTE_DATE,
    TRIP,
)


def is_valid_observation() -> Column:
    """Check that an observation has a positive price and no null trip columns."""
    return (F.col("price") > 0) & all_not_null(*TRIP)


def is_dated_observation() -> Column:
    """Check that an observation is valid and has a booking date."""
    return is_valid_observation() & all_not_null("booking_date")


def quotes_as_observations(
    quotes: DataFrame, booking_date: Column, *extra_columns: str
) -> DataFrame:
    """Unpivot wide quotes, such as the flight fact table, into training observations, keeping ``extra_columns``.

    Quotes have no booking date, so the caller supplies a column or a literal. The observation id
    hashes all quote fields, the fare class and the booking date, so equal fares from different
    quotes stay distinct while duplicate quotes get the same ids.
    """
    derived_columns = {
        "booking_date": booking_date,
        "quote": F.xxhash64(F.to_json(F.struct(*QUOTE_FIELDS))),
    }
    offers = unpivot_fares(
        quotes.withColumns(derived_columns),
        [*ROUTE_DATE, *derived_columns, *extra_columns],
    )
    return offers.withColumn(
        "observation_id", F.xxhash64("quote", "fare_class", "booking_date")
    ).drop("quote")


def filter_valid_observations(
    observations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the id, trip columns, ``extra_columns`` and price of valid observations, keeping duplicates."""
    return observations.filter(is_valid_observation()).select(
        "observation_id", *TRIP, *extra_columns, "price"
    )


def get_price_history(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid observations."""
    return filter_valid_observations(observations, *extra_columns).distinct()


def get_dated_price_history(observations: DataFrame) -> DataFrame:
    """Return deduplicated valid observations that have a booking date."""
    return get_price_history(
        observations.filter(is_dated_observation()), "booking_date"
    )


def daily_min_prices(observations: DataFrame) -> DataFrame:
    """Return the ``lowest_price`` per trip. Duplicates do not affect a minimum, so deduplication is skipped."""
    return (
        observations.filter(is_valid_observation())
        .groupBy(*TRIP)
        .agg(F.min("price").alias("lowest_price"))
    )


def aggregate_price_totals(history: DataFrame, *key: Column | str) -> DataFrame:
    """Compute the row count (``observations``) and exact price sum (``price_total``) per key."""
    return history.groupBy(*key).agg(
        F.count("*").alias("observations"), F.sum("price").alias("price_total")
    )


def pooled_mean(*key: Column | str) -> Column:
    """Compute the mean price over a window of ``aggregate_price_totals`` rows partitioned by ``key``."""
    window = Window.partitionBy(*key)
    return mean_from_sum(
        F.sum("price_total").over(window), F.sum("observations").over(window)
    )


def monthly_averages(observations: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and standard deviation of prices per route, class and departure month."""
    year_month = [
        F.year("departure_date").alias("dep_year"),
        F.month("departure_date").alias("dep_month"),
    ]
    return (
        get_price_history(observations)
        .groupBy(*ROUTE_CLASS, *year_month)
        .agg(
            F.count("*").alias("observations"),
            mean_price().alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("price").alias("stddev_price"),
        )
    )


def with_pct_change(observations: DataFrame) -> DataFrame:
    """Deduplicate and add ``pct_change``, the price's relative deviation from its route, class and month mean.

    Invalid rows get null and are excluded from the means.
    """
    df = observations.withColumn("month_start", month_start())
    valid_price = F.when(is_valid_observation(), F.col("price"))
    with_means = distinct_with_group_totals(
        df, ROUTE_CLASS_MONTH, {"_mean": mean_cents(valid_price)}
    )
    change = relative_change(valid_price, F.col("_mean"))
    return with_means.select(*observations.columns, change.alias("pct_change"))


def quote_deviations(quotes: DataFrame) -> DataFrame:
    """Compute the relative deviation of each quote's four fares from the means for its route and departure month."""
    group_key = [*ROUTE, "month_start"]
    df = quotes.select(
        "quote_id", *ROUTE_DATE, *FARES, month_start().alias("month_start")
    )
    mean_exprs = {f"mean_{fare}": mean_cents(F.col(fare)) for fare in FARES}

    def compute_deviation(fare: str) -> Column:
        change = relative_change(F.col(fare), F.col(f"mean_{fare}"))
        return F.when(all_not_null(*group_key), change).alias(f"pct_change_{fare}")

    return distinct_with_group_totals(df, group_key, mean_exprs).select(
        "quote_id", *ROUTE_DATE, *map(compute_deviation, FARES)
    )


def base_price_lookup(observations: DataFrame) -> DataFrame:
    """Compute the mean price per route and class for all twelve calendar months.

    Months without observations fall back to the overall mean for the route and class.
    """
    df = filter_valid_observations(
        observations.filter(is_valid_fare_class())
    ).withColumn("dep_month", F.month("departure_date"))
    groups = split_by_group_size(df, ROUTE_CLASS)
    small, large = (
        aggregate_price_totals(subset.distinct(), *groups.key, "dep_month")
        for subset in (groups.small, groups.large)
    )
    return base_prices_from_totals(small, groups.key).union(
        base_prices_from_totals(large)
    )


def base_prices_from_totals(
    monthly_totals: DataFrame, key: Sequence[str] = ROUTE_CLASS
) -> DataFrame:
    """Build the ``base_price_lookup`` table from ``aggregate_price_totals`` output per route, class and ``dep_month``.

    To avoid a shuffle, ``key`` may include a hash of route and class that the input is already partitioned by.
    """
    month_stats = F.struct(
        "observations",
        mean_from_sum(F.col("price_total"), F.col("observations")).alias("mean"),
    )
    route_stats = monthly_totals.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("dep_month", month_stats))).alias(
            "up_to_twelve_months"
        ),
        mean_from_sum(F.sum("price_total"), F.sum("observations")).alias("route_mean"),
    )
    month_entry = F.try_element_at("up_to_twelve_months", "dep_month")
    return route_stats.withColumn(
        "dep_month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    ).select(
        *ROUTE_CLASS,
        "dep_month",
        F.coalesce(month_entry["observations"], F.lit(0)).alias("observations"),
        F.coalesce(month_entry["mean"], "route_mean").alias("base_price"),
        F.when(month_entry.isNull(), "route").otherwise("month").alias("basis"),
    )
