"""Feature engineering and labels. Training and scoring share the same feature code."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import is_valid_fare_class
from fareloom.functions.dates import date_parts, lead_days
from fareloom.functions.hashing import deterministic_randint
from fareloom.operators.history import (
    filter_valid_observations,
    quotes_as_observations,
    with_pct_change,
)
from fareloom.operators.holidays import with_holiday_flag
from fareloom.operators.joins import join_by_key
from fareloom.sources.lookups import Lookups

SEED = 42
TRAIN_SHARE = 0.8

# Maps each feature column to the name of its standardized column.
SCALED_FEATURES = {
    "days_until_departure": "scaled_days",
    "dep_month": "scaled_month",
    "day_of_week": "scaled_day_of_week",
    "holiday_flag": "scaled_holiday_flag",
}
FEATURES = tuple(SCALED_FEATURES)


def with_trip_features(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Add lead time, departure date parts and the holiday flag. None of them depends on the current date."""
    return with_holiday_flag(tickets, lookups).withColumns(
        {"days_until_departure": lead_days(), **date_parts()}
    )


def build_labelled_history(observations: DataFrame, lookups: Lookups) -> DataFrame:
    """Return deduplicated valid observations of the four fare classes, with features and the ``pct_change`` label."""
    history = filter_valid_observations(
        observations.filter(is_valid_fare_class()), "booking_date"
    )
    return with_trip_features(with_pct_change(history), lookups)


def build_labelled_fact(fact: DataFrame, as_of: datetime.date) -> DataFrame:
    """Label the flight fact table's valid fares like ``build_labelled_history``, measuring lead time from ``as_of``."""
    flagged = fact.withColumn("holiday_flag", F.col("is_holiday_route"))
    fares = filter_valid_observations(
        quotes_as_observations(flagged, F.lit(as_of), "holiday_flag"),
        "booking_date",
        "holiday_flag",
    )
    return with_pct_change(fares).withColumns(
        {"days_until_departure": lead_days(), **date_parts()}
    )


def with_data_split(
    df: DataFrame,
    key: Sequence[str] = ("observation_id",),
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split`` ('train' or 'test') by hashing ``key``, so assignments are stable as the history grows."""
    num_buckets = 1_000_000
    is_train = deterministic_randint(seed, *key, outcomes=num_buckets) < round(
        train_share * num_buckets
    )
    return df.withColumn("data_split", F.when(is_train, "train").otherwise("test"))


def compute_feature_statistics(cells: DataFrame) -> DataFrame:
    """Compute ``mean_<feature>`` and ``scale_<feature>`` per class from feature combinations weighted by ``rows``.

    The scale is the population standard deviation after mean imputation, or 1 if that is 0.
    Features are integers summed as exact decimals, so a constant feature has a variance of exactly 0.
    Both statistics are null for a feature with no non-null values.
    """
    weight = F.col("rows").cast("decimal(14,0)")
    statistics = [F.count("*").alias("cells")]
    for name in FEATURES:
        value = F.col(name).cast("decimal(7,0)")
        count = F.sum(F.when(value.isNotNull(), weight))
        total = F.sum(weight * value)
        sum_squares = F.sum(weight * value * value)
        variance_numerator = (count * sum_squares - total * total).cast("double")
        variance = F.try_divide(
            variance_numerator, count.cast("double") * F.sum("rows")
        )
        statistics += [
            F.try_divide(total.cast("double"), count.cast("double")).alias(
                f"mean_{name}"
            ),
            F.when(variance == 0, 1.0)
            .otherwise(F.sqrt(variance))
            .alias(f"scale_{name}"),
        ]
    return cells.groupBy("fare_class").agg(*statistics)


def standardize_features(df: DataFrame, is_train: Column) -> DataFrame:
    """Filter to valid fare classes and add standardized features, using statistics from training rows only."""
    df = df.filter(is_valid_fare_class())
    cells = df.groupBy("fare_class", *FEATURES).agg(F.count_if(is_train).alias("rows"))
    class_statistics = F.broadcast(compute_feature_statistics(cells))
    scaled = {
        scaled_name: (F.coalesce(name, f"mean_{name}") - F.col(f"mean_{name}"))
        / F.col(f"scale_{name}")
        for name, scaled_name in SCALED_FEATURES.items()
    }
    return (
        join_by_key(df, class_statistics, ["fare_class"])
        .withColumns(scaled)
        .select(*df.columns, *scaled)
    )
