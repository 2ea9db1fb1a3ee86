"""File-based streaming sources and replay of stored tables as streams."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.sources.bronze import TEXT_SCHEMA, parse_bronze_records
from fareloom.sources.files import StoragePath
from fareloom.sources.inputs import ARRIVAL_TIME_COLUMNS, Inputs
from fareloom.streaming.job import StreamJob

MAX_BATCH_BYTES = 256 * 1024**3
MIN_REPLAY_PARTS = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, oldest first, up to ``batch_bytes`` per micro-batch.

    The limit only bounds the work per batch. Job output does not depend on batch boundaries or input order.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def read_bronze_stream(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """Stream raw ingested lines from a bronze folder, which must already contain at least one load."""
    reader = spark.readStream.schema(TEXT_SCHEMA).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return parse_bronze_records(reader.text(bronze_folder))


class TableReplay:
    """Replays an input table as a stream in arrival-time order, in parts of about one micro-batch each.

    This lets a streaming job use the same code for historical backfills and incremental processing.
    The parts are written to ``folder``.
    """

    def __init__(self, data: Inputs, table: str, folder: StoragePath):
        df = data.table(table)
        arrival_time = F.col(ARRIVAL_TIME_COLUMNS[table])
        num_parts = max(
            MIN_REPLAY_PARTS,
            math.ceil(
                StoragePath(data.spark, data.path(table)).size() / MAX_BATCH_BYTES
            ),
        )
        quantiles = F.percentile_approx(
            arrival_time, [i / num_parts for i in range(1, num_parts)], 20 * num_parts
        )
        bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []

        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        df.withColumn(
            "part", _find_part_number(arrival_time, bounds)
        ).write.partitionBy("part").parquet(self._waiting.path)
        self._parts = sorted(
            self._waiting.names("part="),
            key=lambda name: int(name.removeprefix("part=")),
        )
        if self._parts:
            self._inbox.make_folder()
        else:
            # Emit one empty batch so the job still creates its tables.
            df.write.parquet(self._inbox.path)
        # Read each part as one batch: its files are not time-ordered, and in-order input is cheapest to process.
        self.stream = read_parquet_stream(
            data.spark, self._inbox.path, df.schema, batch_bytes=None
        )

    @property
    def finished(self) -> bool:
        return not self._parts

    def deliver(self) -> None:
        """Move the next part, if any, into the stream's source folder."""
        if self._parts:
            name = self._parts.pop(0)
            (self._waiting / name).move_to(self._inbox / name)


def backfill(job: StreamJob, *replays: TableReplay) -> StreamJob:
    """Run the job on the replays one part at a time, stopping after each and resuming from its checkpoints."""
    while True:
        for replay in replays:
            replay.deliver()
        job.drain()
        if all(replay.finished for replay in replays):
            return job


def _find_part_number(
    arrival_time: Column, bounds: Sequence[str], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` earlier than ``arrival_time``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    right = _find_part_number(arrival_time, bounds[mid + 1 :], offset + mid + 1)
    return F.when(
        arrival_time <= bounds[mid],
        _find_part_number(arrival_time, bounds[:mid], offset),
    ).otherwise(right)
