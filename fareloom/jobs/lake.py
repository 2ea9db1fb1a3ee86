"""Table locations in the fare data lake."""

from pyspark.sql import SparkSession

from fareloom.sources.exports import RouteExport
from fareloom.sources.scratch import create_scratch_folder
from fareloom.sources.tables import (
    MonthPartitionedTable,
    RouteTable,
    AppendOnlyTable,
    VersionedFolder,
)


class Lake:
    """Medallion tables under one root directory: bronze (raw), silver (validated) and gold (modelled).

    ``fmt`` is the file format for newly created route-bucketed and month-partitioned tables.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root

        def make_bucketed_table(name: str) -> RouteTable:
            return RouteTable(spark, f"{root}/{name}", fmt=fmt)

        def make_partitioned_table(name: str) -> MonthPartitionedTable:
            return MonthPartitionedTable(
                spark, f"{root}/{name}", "departure_date", fmt=fmt
            )

        self.bronze = f"{root}/bronze/responses"
        self.request_log = make_partitioned_table("bronze/request_log")
        self.file_log = make_bucketed_table("bronze/file_log")

        self.cumulative = make_bucketed_table("silver/cumulative")
        self.quarantine = make_bucketed_table("silver/quarantine")
        self.flat = make_bucketed_table("silver/flat")
        self.gate_report = make_bucketed_table("silver/gate_report")
        self.verified = make_bucketed_table("silver/verified")
        self.enriched = make_bucketed_table("silver/enriched")
        self.holiday_corrections = make_bucketed_table("silver/holiday_corrections")
        self.holiday_calendar = VersionedFolder(
            spark, f"{root}/silver/holiday_calendar"
        )
        self.current_fares = make_partitioned_table("silver/current_fares")
        self.keyless_quotes = AppendOnlyTable(spark, f"{root}/silver/keyless_quotes")
        self.yearly_histories = f"{root}/silver/yearly"

        self.dim_date = AppendOnlyTable(spark, f"{root}/gold/dim_date")
        self.dim_airport = AppendOnlyTable(spark, f"{root}/gold/dim_airport")
        self.dim_holiday = AppendOnlyTable(spark, f"{root}/gold/dim_holiday")
        self.dim_currency = AppendOnlyTable(spark, f"{root}/gold/dim_currency")
        self.fact = make_bucketed_table("gold/fact_flight")
        self.export = RouteExport(spark, f"{root}/gold/fact_flight_export")
        self.verdicts = VersionedFolder(spark, f"{root}/gold/verdicts")
        self.currency_usage = VersionedFolder(spark, f"{root}/gold/currency_usage")
        self.trip_sketches = VersionedFolder(spark, f"{root}/gold/trip_sketches")
        self.training_history = VersionedFolder(spark, f"{root}/gold/training_history")
        self.features = VersionedFolder(spark, f"{root}/gold/features")

        self.models = f"{root}/models"
        self.run_log = AppendOnlyTable(spark, f"{root}/run_log")

    @classmethod
    def new(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared checkpoint directory."""
        return cls(spark, create_scratch_folder(spark, "lake").path)
