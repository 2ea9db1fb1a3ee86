"""Bronze layer ingestion and data quality audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.ingest import ingest_fares
from fareloom.jobs.lake import Lake
from fareloom.jobs.silver import store_responses
from fareloom.operators import paging, response_audits
from fareloom.sources.inputs import Inputs


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests an ingestion run would make, one per watched route and date."""
    return paging.build_request_grid(Inputs(spark, data_dir).table("watched_routes"))


def ingest_fares_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded API responses for every watched route and date, and return each request's outcome."""
    inputs = Inputs(spark, data_dir)
    fetch_pages = partial(paging.recorded_pages, calls=inputs.table("api_calls"))
    return ingest_fares(
        Lake.new(spark), inputs.table("watched_routes"), fetch_pages
    ).drop("error")


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API calls, throttling, timeouts, pages recovered by retries and pages lost."""
    return paging.daily_call_health(Inputs(spark, data_dir).table("api_calls"))


def quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid responses, quarantine blank, corrupt and error lines, and return the quarantined rows."""
    lake = Lake.new(spark)
    store_responses(lake, Inputs(spark, data_dir).lines, require_data=True)
    return lake.quarantine.read().drop("file")


def missing_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route-month folders that a load would silently skip because they contain no readable quotes."""
    return response_audits.find_folders_without_quotes(Inputs(spark, data_dir).lines)


def validate_response_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, mistyped and invalid values per year and expected quote field."""
    return response_audits.validate_quote_fields(Inputs(spark, data_dir).lines)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths and types observed in responses per year, to detect API schema drift."""
    return response_audits.discover_json_paths(Inputs(spark, data_dir).lines)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line and quote counts per route, from raw input to the verified table."""
    return response_audits.reconcile_layers(Inputs(spark, data_dir).lines)
