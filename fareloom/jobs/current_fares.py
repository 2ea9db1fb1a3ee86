"""Incremental loads of refetched quotes into tables with one row per route and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.jobs.lake import Lake
from fareloom.operators.cleansing import RECENCY_ORDER, get_latest_quotes
from fareloom.operators.ordered import first_per_key
from fareloom.schema import ROUTE_DATE
from fareloom.session import run_concurrently
from fareloom.sources.tables import RouteTable


def append_new_departures(table: RouteTable, quotes: DataFrame) -> None:
    """Append the earliest fetched quote for each route and date not already in the table.

    Existing rows are never updated, so the load is idempotent.
    """
    table.append_new(first_per_key(quotes, ROUTE_DATE, RECENCY_ORDER), ROUTE_DATE)


def merge_latest_quotes(lake: Lake, quotes: DataFrame) -> None:
    """Upsert the latest quote and earliest fetch time for each route and date into the current fares table.

    Both are computed across all loads, so the merge is idempotent and independent of load order.
    Quotes with a null route or date column are written to a reject table.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_quotes(
            df, F.min("first_fetched_at").alias("first_fetched_at")
        )

    has_key = all_not_null(*ROUTE_DATE)
    updates = deduplicate(
        quotes.filter(has_key).withColumn("first_fetched_at", F.col("fetched_at"))
    )
    writes = [
        lambda: lake.current_fares.merge(
            updates, lambda target, source: deduplicate(target.unionByName(source))
        ),
        lambda: lake.keyless_quotes.append_new(
            quotes.filter(~has_key).distinct(), ["quote_id"]
        ),
    ]
    run_concurrently(lake.spark, writes)
