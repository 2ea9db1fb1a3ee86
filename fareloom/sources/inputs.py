"""Input tables in a data directory, read with explicit schemas."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fareloom.schema import FARES, MONEY
from fareloom.sources.lookups import (
    AIRPORTS_SCHEMA,
    HOLIDAY_DATES_SCHEMA,
    HOLIDAY_RULES_SCHEMA,
    Lookups,
)

_TICKET_SCHEMA = f"""origin string, destination string, departure_date date, booking_date date,
    fare_class string, price {MONEY}"""

SCHEMAS = {
    "fare_observations": f"observation_id bigint, {_TICKET_SCHEMA}, received_at timestamp_ntz",
    "deal_requests": f"request_id bigint, {_TICKET_SCHEMA}, submitted_at timestamp_ntz",
    "fare_quotes": f"""quote_id bigint, origin string, destination string, departure_date date,
        currency_code string, one_way boolean, {", ".join(f"{fare} {MONEY}" for fare in FARES)},
        fetched_at timestamp_ntz""",
    "bronze_lines": """line_id bigint, route_label string, folder_year int, folder_month int,
        fetched_at timestamp_ntz, payload string""",
    "bronze_files": "file_id bigint, folder_path string, file_text string",
    "nested_responses": """response_id bigint, route_label string, folder_year int, fetched_at timestamp_ntz,
        quote_list array<struct<currencycode: string, departuredate: string, oneway: boolean,
            origin: struct<iatacode: string>, destination: struct<iatacode: string>,
            pricemetrics: array<struct<amount: string>>>>""",
    "watched_routes": "watch_id bigint, origin string, destination string, start_date date, end_date date",
    "api_calls": """call_id bigint, origin string, destination string, departure_date date, page_no int,
        attempt_no int, called_at timestamp_ntz, http_status int, has_next boolean, payload string""",
    "airports": AIRPORTS_SCHEMA,
    "holiday_dates": HOLIDAY_DATES_SCHEMA,
    "holiday_rules": HOLIDAY_RULES_SCHEMA,
}

# Arrival timestamp column of each table that is also consumed as a feed.
ARRIVAL_TIME_COLUMNS = {
    "bronze_lines": "fetched_at",
    "fare_quotes": "fetched_at",
    "fare_observations": "received_at",
    "deal_requests": "submitted_at",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def observations(self) -> DataFrame:
        """Fare observations over time. Rows with the same ``observation_id`` are duplicates."""
        return self.table("fare_observations")

    @cached_property
    def requests(self) -> DataFrame:
        """Tickets submitted for deal evaluation. Rows with the same ``request_id`` are duplicates."""
        return self.table("deal_requests")

    @cached_property
    def quotes(self) -> DataFrame:
        """Flattened quotes with four fare classes. Rows with the same ``quote_id`` are duplicates."""
        return self.table("fare_quotes")

    @cached_property
    def lines(self) -> DataFrame:
        """Raw service responses, with their route label and partition year and month.

        JSON compresses so well that even a small file is expensive to parse, so inputs with
        few partitions are repartitioned across all cores.
        """
        lines = self.table("bronze_lines")
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            lines.repartition(parallelism)
            if lines.rdd.getNumPartitions() * 2 < parallelism
            else lines
        )

    @cached_property
    def responses(self) -> DataFrame:
        """Parsed service responses, before flattening."""
        return self.table("nested_responses")

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.table("airports"), self.table("holiday_dates"))
