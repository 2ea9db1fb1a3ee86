"""Data quality checks and cleansing for quotes, observations and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.jobs.lake import Lake
from fareloom.jobs.silver import verify_quotes
from fareloom.operators import cleansing, outliers, quality
from fareloom.operators.joins import join_by_key
from fareloom.schema import QUOTE_FIELDS, ROUTE
from fareloom.sources.inputs import Inputs


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quotes for routes that pass all checks, and report each route's status and saved row count."""
    lake = Lake.new(spark)
    verify_quotes(lake, Inputs(spark, data_dir).quotes)
    saved_counts = (
        lake.verified.read().groupBy(*ROUTE).agg(F.count("*").alias("saved_rows"))
    )
    return join_by_key(lake.gate_report.read(), saved_counts, ROUTE).fillna(
        0, "saved_rows"
    )


def route_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's quote count and null counts for all non-route quote fields, not just fares."""
    return quality.count_nulls(
        Inputs(spark, data_dir).quotes,
        [name for name in QUOTE_FIELDS if name not in ROUTE],
    )


def duplicate_departure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route/date keys, distinguishing identical fares from conflicting ones."""
    return quality.duplicate_keys(Inputs(spark, data_dir).quotes)


def fare_class_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares priced below a lower class, which suggests the amounts are out of order."""
    return quality.find_class_inversions(Inputs(spark, data_dir).quotes)


def departure_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges that need refetching because a route has no complete quote for them."""
    return quality.find_coverage_gaps(Inputs(spark, data_dir).quotes)


def dedupe_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the cheapest offer per route, date and class."""
    return cleansing.select_cheapest_offers(Inputs(spark, data_dir).observations)


def cleanse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest complete quote per route and date instead of rejecting the whole batch."""
    return cleansing.repair_quotes(Inputs(spark, data_dir).quotes)


def fill_missing_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote, with missing fares imputed from prices on the same route."""
    return cleansing.impute_fares(Inputs(spark, data_dir).quotes)


def standardize_deal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize manually entered requests, adding a rejection reason to those that cannot be scored."""
    data = Inputs(spark, data_dir)
    return cleansing.standardize_requests(data.requests, data.table("airports"))


def error_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely error fares: prices far from the median for their route, class and month."""
    return outliers.find_median_outliers(Inputs(spark, data_dir).observations)
