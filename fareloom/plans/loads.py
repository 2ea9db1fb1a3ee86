"""Incrementally loaded tables, backfilled by replaying the quote history one period at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.jobs import gold
from fareloom.jobs.current_fares import merge_latest_quotes
from fareloom.jobs.lake import Lake
from fareloom.jobs.migration import (
    convert_tables,
    describe_response_tables,
    load_responses,
)
from fareloom.operators.holidays import enrich_holidays
from fareloom.operators.joins import join_by_key
from fareloom.operators.star import HOLIDAY_KEY
from fareloom.sources.inputs import Inputs

# Inclusive start and exclusive end of each load's fetched_at range; None means unbounded.
Periods = Sequence[tuple[str | None, str | None]]

TWO_QUARTERS: Periods = ((None, "2025-04-01"), ("2025-04-01", None))
OLDEST_LAST: Periods = (
    ("2025-03-01", "2025-05-01"),
    ("2025-05-01", None),
    (None, "2025-03-01"),
)


def overwrite_reloaded_routes(
    spark: SparkSession, data_dir: str, periods: Periods = TWO_QUARTERS
) -> DataFrame:
    """Overwrite the routes in each load, so every route keeps only the quotes from the last load containing it."""
    table = Lake.new(spark).verified
    for load_no, batch_df in enumerate(
        split_into_loads(Inputs(spark, data_dir).quotes, periods), 1
    ):
        table.replace_routes(
            batch_df.drop("fetched_at").withColumn("load_no", F.lit(load_no))
        )
    return table.read()


def upsert_latest_quotes(
    spark: SparkSession, data_dir: str, periods: Periods = OLDEST_LAST
) -> DataFrame:
    """Upsert the latest quote per route and departure date into the current fares table, regardless of load order."""
    lake = Lake.new(spark)
    for batch_df in split_into_loads(Inputs(spark, data_dir).quotes, periods):
        merge_latest_quotes(lake, batch_df)
    return lake.current_fares.read()


def migrate_route_tables(
    spark: SparkSession, data_dir: str, periods: Periods = TWO_QUARTERS
) -> DataFrame:
    """Migrate the nested and flat route tables from Parquet to ORC after the first load, and return control totals."""
    lake = Lake.new(spark)
    first_batch, *remaining_batches = split_into_loads(
        Inputs(spark, data_dir).responses, periods
    )
    load_responses(lake, first_batch)
    convert_tables([lake.cumulative, lake.flat], "parquet", "orc")
    for batch_df in remaining_batches:
        load_responses(lake, batch_df)
    return describe_response_tables(lake)


def dim_date(
    spark: SparkSession, data_dir: str, periods: Periods = TWO_QUARTERS
) -> DataFrame:
    """Build the date dimension with one row per departure date, deduplicated across routes and loads."""
    lake = Lake.new(spark)
    for batch_df in split_into_loads(Inputs(spark, data_dir).quotes, periods):
        gold.load_dates(lake, batch_df)
    return lake.dim_date.read()


def dim_airport(
    spark: SparkSession, data_dir: str, periods: Periods = TWO_QUARTERS
) -> DataFrame:
    """Build the airport dimension from the distinct origin and destination codes and their airport names."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.new(spark)
    for batch_df in split_into_loads(inputs.quotes, periods):
        gold.load_airports(lake, batch_df, inputs.lookups.airports)
    return lake.dim_airport.read()


def dim_holiday(
    spark: SparkSession, data_dir: str, periods: Periods = TWO_QUARTERS
) -> DataFrame:
    """Build the holiday dimension, adding each row's surrogate key from the first load to show that keys are stable."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.new(spark)
    # A DataFrame resolves its file listing on creation, so each read is a snapshot of the table after that load.
    snapshots = []
    for load_no, batch_df in enumerate(
        split_into_loads(enrich_holidays(inputs.quotes, inputs.lookups), periods), 1
    ):
        gold.load_holidays(lake, batch_df, load_no)
        snapshots.append(lake.dim_holiday.read())
    first_load_keys = snapshots[0].select(
        *HOLIDAY_KEY, F.col("holiday_key").alias("key_after_first_load")
    )
    final_df = snapshots[-1].select(
        *HOLIDAY_KEY, "holiday_name", "load_no", "holiday_key"
    )
    return join_by_key(final_df, first_load_keys, HOLIDAY_KEY)


def split_into_loads(quotes: DataFrame, periods: Periods) -> list[DataFrame]:
    """Split the quotes by ``fetched_at`` into one DataFrame per period."""

    def filter_by_period(start: str | None, end: str | None) -> DataFrame:
        filtered_df = quotes.filter(F.col("fetched_at") >= start) if start else quotes
        return filtered_df.filter(F.col("fetched_at") < end) if end else filtered_df

    return [filter_by_period(*period) for period in periods]
