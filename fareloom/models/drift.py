"""Measure feature drift between submitted tickets and the historical training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import first_matching_reason
from fareloom.functions.dates import nearest_horizon
from fareloom.models.features import with_trip_features
from fareloom.operators.cleansing import ticket_validation_checks
from fareloom.schema import HORIZONS, TICKET
from fareloom.sources.lookups import Lookups

BINS = {
    "days_until_departure": HORIZONS,
    "month": range(1, 13),
    "day_of_week": range(1, 8),
    "holiday_flag": (0, 1),
}


def feature_drift(
    requests: DataFrame, observations: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute the population stability index (PSI) of valid tickets per fare class, submission year and feature.

    The result, ``drift_index``, is 0 for identical distributions; retraining is commonly recommended above
    about 0.25. Each bin gets a pseudocount of 0.5 so that empty bins contribute without making the PSI infinite.
    """
    submitted = requests.select(
        "request_id", *TICKET, F.year("submitted_at").alias("submit_year")
    )
    request_histograms = _histograms(submitted, lookups, "request", "submit_year")
    history_histograms = _histograms(
        observations.select("observation_id", *TICKET), lookups, "history"
    )
    bins = F.coalesce(
        *(
            F.when(F.col("feature") == name, F.lit(list(values)))
            for name, values in BINS.items()
        )
    )

    def get_bin_proportion(source: str, bin_value: Column) -> Column:
        return (F.zeroifnull(F.try_element_at(source, bin_value)) + 0.5) / (
            F.col(f"{source}_rows") + F.size(bins) / 2
        )

    def add_psi_term(acc: Column, bin_value: Column) -> Column:
        actual = get_bin_proportion("request", bin_value)
        expected = get_bin_proportion("history", bin_value)
        return acc + (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(bins, F.lit(0.0), add_psi_term).alias("drift_index")
    joined = request_histograms.join(
        F.broadcast(history_histograms), ["fare_class", "feature"]
    )
    return joined.select(
        "fare_class", "submit_year", "feature", "request_rows", "history_rows", psi
    )


def _histograms(
    tickets: DataFrame, lookups: Lookups, source: str, *extra_keys: str
) -> DataFrame:
    """Return a bin-to-count map and the total row count per fare class, ``extra_keys`` and feature."""
    valid = with_trip_features(
        tickets.filter(
            first_matching_reason(ticket_validation_checks()).isNull()
        ).distinct(),
        lookups,
    )
    bin_columns = {
        "days_until_departure": nearest_horizon(F.col("days_until_departure")),
        "month": F.col("dep_month"),
    }
    group_keys = ["fare_class", *extra_keys]
    joint_counts = valid.withColumns(bin_columns).groupBy(*group_keys, *BINS).count()
    by_feature = joint_counts.unpivot(
        [*group_keys, "count"], list(BINS), "feature", "bin"
    )
    bin_counts = by_feature.groupBy(*group_keys, "feature", "bin").agg(
        F.sum("count").alias("rows")
    )
    histogram = F.map_from_entries(F.collect_list(F.struct("bin", "rows")))
    return bin_counts.groupBy(*group_keys, "feature").agg(
        histogram.alias(source), F.sum("rows").alias(f"{source}_rows")
    )
