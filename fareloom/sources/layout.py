"""Partition layout and bucket sizing for stored tables."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.sources.files import StoragePath, create_append_writer
from fareloom.sources.literals import create_literal_table

MONTH, BUCKET = "month", "bucket"
BUCKETS_SETTING = "spark.fareloom.buckets"
BUCKET_BYTES_SETTING = "spark.fareloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 1024**2
MIN_BUCKETS = 8


def get_bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def estimate_bucket_count(rows: DataFrame, by_month: bool) -> int:
    """Estimate a new table's bucket count from the largest input of its initial load.

    Tables partitioned by month are assumed to span one year.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    # Ignore the very large default size that Spark reports for inputs without statistics.
    max_input_bytes = max((size for size in input_sizes if size < 2**56), default=0)
    estimated_buckets = max(
        MIN_BUCKETS, math.ceil(max_input_bytes / get_bucket_bytes(rows.sparkSession))
    )
    return math.ceil(
        int(rows.sparkSession.conf.get(BUCKETS_SETTING, str(estimated_buckets)))
        / (12 if by_month else 1)
    )


@dataclass(frozen=True)
class PartitionLayout:
    """Hash partitioning on the ``by`` columns: ``bucket=N``, or ``month=2024-07/bucket=N`` if ``date`` is set."""

    schema: StructType
    fmt: str
    date: str | None
    by: Sequence[str]
    buckets: int

    @classmethod
    def from_json(cls, text: str) -> PartitionLayout:
        values = json.loads(text)
        return cls(**values | {"schema": StructType.fromJson(values["schema"])})

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    def folder(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in self._levels().items()
            ),
        )

    def month_folder(self) -> Column:
        return F.concat(F.lit(f"{MONTH}="), self._levels()[MONTH])

    def folders(self, root: StoragePath) -> list[str]:
        """List the existing partition paths under ``root``."""
        if not self.date:
            return root.names(BUCKET)
        return [
            f"{month}/{bucket}"
            for month in root.names(MONTH)
            for bucket in (root / month).names(BUCKET)
        ]

    def write(self, rows: DataFrame, root: StoragePath, regroup: bool = True) -> None:
        """Append rows to their partitions, sorted by date and key.

        With ``regroup``, rows are rebalanced first, and skewed partitions are split across multiple tasks.
        """
        partition_cols = self._levels()
        bucketed_df = rows.select(*self.schema.names).withColumns(partition_cols)
        rebalanced_df = (
            bucketed_df.hint("rebalance", *partition_cols) if regroup else bucketed_df
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            *partition_cols, *filter(None, [self.date, *self.by])
        )
        create_append_writer(sorted_df).partitionBy(*partition_cols).format(
            self.fmt
        ).save(root.path)

    def read(
        self, root: StoragePath, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all partitions, or only the given ones without listing any others."""
        candidates = (
            [root]
            if partitions is None
            else [root / partition for partition in sorted(partitions)]
        )
        paths = [candidate.path for candidate in candidates if candidate.exists()]
        if not paths:
            return create_literal_table(root.spark, self.schema)
        read_schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{MONTH} string, {BUCKET} string")]
        )
        reader = (
            root.spark.read.format(self.fmt)
            .schema(read_schema)
            .option("basePath", root.path)
        )
        return reader.load(paths).select(*self.schema.names)

    def _levels(self) -> dict[str, Column]:
        bucket = {
            BUCKET: (
                F.crc32(F.concat_ws("-", *self.by).cast("binary")) % self.buckets
            ).cast("int")
        }
        return (
            {MONTH: F.coalesce(F.date_format(self.date, "yyyy-MM"), F.lit("none"))}
            | bucket
            if self.date
            else bucket
        )
