"""Define and run a streaming job's sinks, each with its own checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.operators.joins import anti_join_by_key
from fareloom.schema import ROUTE
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.sources.tables import BucketedTable, MonthPartitionedTable, RouteTable

ARRIVAL_DAY = "arrival_day"


class StreamJob:
    """Manages the output tables and checkpoints of one streaming job under ``folder``.

    A job recreated with the same folder resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._writers: list[DataStreamWriter] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def append(self, name: str, stream: DataFrame) -> StreamJob:
        """Append every row of the stream to the table ``name``, exactly once."""
        path = f"{self.folder}/{name}"
        self._readers[name] = lambda: self.spark.read.schema(stream.schema).parquet(
            path
        )
        return self._add(
            name, stream.writeStream.format("parquet").option("path", path)
        )

    def upsert(
        self, name: str, aggregated_df: DataFrame, key: Sequence[str], date: str
    ) -> StreamJob:
        """Upsert the changed groups of a streaming aggregation into the table ``name``."""
        table = self.date_table(
            name, date, [column for column in key if column != date]
        )

        def upsert_batch(updates: DataFrame, _: int) -> None:
            if not table.exists():
                table.create(updates)
                return
            # Materialize first: an upsert evaluates its input several times, which would repeat the state update.
            with scratch_folder(self.spark) as scratch:
                table.upsert(materialize(updates, scratch), key)

        return self._add(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )

    def each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamJob:
        """Call ``handler(batch, batch_id)`` for each micro-batch. The last batch may be retried after a restart."""
        return self._add(name, stream.writeStream.foreachBatch(handler))

    def route_table(self, name: str) -> RouteTable:
        table = RouteTable(self.spark, f"{self.folder}/{name}")
        self._readers[name] = table.read
        return table

    def date_table(
        self, name: str, date: str, bucket_by: Sequence[str] = ROUTE
    ) -> MonthPartitionedTable:
        table = MonthPartitionedTable(
            self.spark, f"{self.folder}/{name}", date, bucket_by
        )
        self._readers[name] = table.read
        return table

    def read(self, name: str) -> DataFrame:
        return self._readers[name]().drop(ARRIVAL_DAY, "batch_id")

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start all queries, triggering every ``interval`` until they are stopped."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self._writers
        ]

    def drain(self) -> None:
        """Process all available input, then stop."""
        queries = [
            writer.trigger(availableNow=True).start() for writer in self._writers
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _add(self, name: str, writer: DataStreamWriter) -> StreamJob:
        self._writers.append(
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
        )
        return self


def append_and_aggregate(
    table: BucketedTable, batch: DataFrame, *aggregates: Column
) -> dict:
    """Append the batch and return named aggregates computed in the same pass. The results must be small.

    Every action on a batch rescans all columns of its files, regardless of which ones it needs.
    """
    metrics = Observation()
    table.append(batch.observe(metrics, *aggregates))
    try:
        return metrics.get
    except Py4JJavaError:
        # Spark drops the observation from a plan that turns out to have no rows.
        return batch.agg(*aggregates).first().asDict()


def deduplicate_batch(
    batch: DataFrame, history: MonthPartitionedTable, id_column: str
) -> DataFrame:
    """Drop duplicate rows in the batch and rows whose ID is already in ``history``, regardless of age.

    Duplicates share the original's ``arrival_day``, so only the days in the batch are scanned.
    ``dropDuplicates`` would keep every ID in state indefinitely and shuffle all its duplicates to one task.
    """
    distinct_df = batch.distinct()
    return (
        anti_join_by_key(distinct_df, history.read_days_of(batch), [id_column])
        if history.exists()
        else distinct_df
    )


def merge_batch_idempotently(
    table: BucketedTable,
    summaries: DataFrame,
    key: Sequence[str],
    batch_id: int,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's summaries into a table of running totals without double counting on retry.

    ``agg_fn`` must sum rows per key and keep the maximum ``batch_id``, which tracks the batches already applied.
    """

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        already_applied = existing.filter(F.col("batch_id") >= batch_id)
        return agg_fn(
            existing.unionByName(anti_join_by_key(incoming, already_applied, key))
        )

    table.merge(summaries, merge_totals)
