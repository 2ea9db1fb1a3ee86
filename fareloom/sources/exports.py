"""Table exports for downstream tools: unpartitioned Parquet files with exactly the table's columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.joins import (
    find_mismatched_keys,
    semi_join_by_key,
    anti_join_by_key,
)
from fareloom.schema import QUOTE_FIELDS, ROUTE
from fareloom.sources.files import StoragePath, create_append_writer
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.sources.tables import REPLACED, select_routes


class RouteExport:
    """A Parquet export in which each file holds a narrow, sorted range of routes.

    Readers that filter on ``origin`` and ``destination`` can skip files using min/max statistics.
    Partitioning by route would not work, as partition directories cannot distinguish null codes from empty ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = StoragePath(spark, path)

    def exists(self) -> bool:
        return self._folder.holds_data()

    def read(self, routes: Sequence[str] | None = None) -> DataFrame:
        return select_routes(self.spark.read.parquet(self.path), routes)

    def append(self, df: DataFrame) -> None:
        create_append_writer(
            df.repartitionByRange(*QUOTE_FIELDS).sortWithinPartitions(*QUOTE_FIELDS)
        ).parquet(self.path)

    def catch_up(self, source_df: DataFrame, routes: DataFrame) -> None:
        """Incrementally sync the given routes with ``source_df``, which must not contain duplicates.

        New rows are appended as new files. Only files containing rows no longer in the source are rewritten:
        they are moved to ``_replaced``, and their remaining rows are exported again.
        """
        exported_df = self.read().withColumn("_file", F.col("_metadata.file_name"))
        stale_df = anti_join_by_key(
            semi_join_by_key(exported_df, routes, ROUTE),
            semi_join_by_key(source_df, routes, ROUTE),
            source_df.columns,
        )
        stale_files = [
            name for (name,) in stale_df.select("_file").distinct().collect()
        ]
        for name in stale_files:
            (self._folder / name).move_to(self._folder / REPLACED / name)
        exported_df = self.spark.read.schema(source_df.schema).parquet(self.path)
        with scratch_folder(self.spark) as scratch:
            if stale_files:
                routes = materialize(
                    find_mismatched_keys(source_df, exported_df, ROUTE), scratch
                )
            self.append(
                anti_join_by_key(
                    semi_join_by_key(source_df, routes, ROUTE),
                    semi_join_by_key(exported_df, routes, ROUTE),
                    QUOTE_FIELDS,
                )
            )
