"""Silver layer plans that transform raw or nested responses into flat, verified quotes."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import silver
from fareloom.jobs.lake import Lake
from fareloom.operators import responses
from fareloom.schema import HISTORY_YEARS, ROUTE_DATE
from fareloom.sources.bronze import land_lines, filter_lines
from fareloom.sources.inputs import Inputs


def consolidate_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each route's monthly JSON files into one nested table and return a summary per route."""
    lake = Lake.new(spark)
    land_lines(Inputs(spark, data_dir).lines, lake.bronze)
    silver.consolidate_bronze_files(lake)
    return responses.describe_histories(lake.cumulative.read())


def bronze_to_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the verified table from raw JSON files, keeping only routes that pass validation."""
    lake = Lake.new(spark)
    land_lines(Inputs(spark, data_dir).lines, lake.bronze)
    silver.build_verified(lake)
    return lake.verified.read()


def reprice_and_verify(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Replace the fares in nested responses with synthetic values, then verify and write the quotes."""
    lake = Lake.new(spark)
    nested_responses = Inputs(spark, data_dir).responses
    silver.verify_quotes(
        lake,
        silver.prepare_quotes_for_verification(
            filter_lines(nested_responses, years=HISTORY_YEARS), seed
        ),
    )
    return lake.verified.read()


def merge_yearly_histories(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2023, 2024)
) -> DataFrame:
    """Write one nested table per year, union the given years, and count quotes and amounts per response."""
    lake = Lake.new(spark)
    nested_responses = Inputs(spark, data_dir).responses
    silver.store_yearly_histories(lake, nested_responses)
    merged_responses, _ = silver.union_yearly_tables(
        lake, years, nested_responses.schema
    )
    count_columns = responses.quote_count().alias(
        "quote_count"
    ), responses.amount_count().alias("amount_count")
    return merged_responses.select(
        "response_id", "route_label", "folder_year", *count_columns
    )


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested responses into one typed row per quote, with the four fares as columns."""
    return responses.flatten_quotes(Inputs(spark, data_dir).responses, ["response_id"])


def fares_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot fares into one row per quote and fare class."""
    return responses.unpivot_fares(
        Inputs(spark, data_dir).quotes, ["quote_id", *ROUTE_DATE, "currency_code"]
    )
