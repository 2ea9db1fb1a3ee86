"""Directory-based Parquet and ORC tables whose interrupted loads can be retried.

These formats have no transactions, so each table must have one writer at a time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.functions.routes import route_label
from fareloom.operators.joins import find_mismatched_keys, join_by_key, anti_join_by_key
from fareloom.schema import ROUTE, ROUTE_LABEL
from fareloom.sources.files import OwnedFolder, StoragePath, create_append_writer
from fareloom.sources.layout import (
    BUCKET,
    PartitionLayout,
    get_bucket_bytes,
    estimate_bucket_count,
)

LAYOUT_FILE = "_layout.json"
PENDING_FILE = "_pending"
STAGING = "_staging"
REPLACED = "_replaced"
# Rebucket once buckets reach this multiple of their target size.
MAX_BUCKET_GROWTH_FACTOR = 4


def get_route_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the route key columns: the route label if present, otherwise the two airport columns."""
    return ROUTE_LABEL if "route_label" in columns else ROUTE


def select_routes(rows: DataFrame, routes: Sequence[str] | None) -> DataFrame:
    """Filter to the given ``AAA-BBB`` routes, or return all rows if ``routes`` is ``None``."""
    if routes is None:
        return rows
    if get_route_columns(rows.columns) == ROUTE_LABEL:
        return rows.filter(F.col("route_label").isin(list(routes)))
    # The origin filter is redundant, but it can be pushed down to the scan to skip row groups.
    origins = {
        label[:index]
        for label in routes
        for index, char in enumerate(label)
        if char == "-"
    }
    return rows.filter(
        F.col("origin").isin(sorted(origins)) & route_label().isin(list(routes))
    )


def read_table(
    spark: SparkSession,
    path: str,
    routes: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the given routes from a bucketed table, a folder's latest version, or any table Spark can load."""
    table = RouteTable(spark, path)
    if table.exists():
        return table.read(routes)
    latest = VersionedFolder(spark, path).latest()
    return select_routes(
        AppendOnlyTable(spark, latest.path if latest else path, fmt).read(), routes
    )


class AppendOnlyTable:
    """An append-only table, such as a dimension or a log. Later loads may add columns."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path
        self.fmt = fmt

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).holds_data()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows with schema merging. Pass ``schema`` to avoid inferring it from file footers."""
        reader = self.spark.read.format(self.fmt).option("mergeSchema", "true")
        return (reader if schema is None else reader.schema(schema)).load(self.path)

    def append(self, rows: DataFrame) -> None:
        create_append_writer(rows).format(self.fmt).option("mergeSchema", "true").save(
            self.path
        )

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. Key comparison is null-safe."""
        if self.exists():
            rows = anti_join_by_key(rows, self.read(rows.select(*key).schema), key)
        self.append(rows)

    def append_evolving(self, rows: DataFrame) -> None:
        """Append with schema evolution: columns may be added, omitted or reordered without rewriting files.

        Type changes are rejected because writing them would make the table unreadable.
        """
        existing_types = dict(self.read().dtypes) if self.exists() else {}
        changed_columns = [
            name
            for name, dtype in rows.dtypes
            if existing_types.get(name, dtype) != dtype
        ]
        if changed_columns:
            raise ValueError(
                f"the load changes the type of {changed_columns} in {self.path}"
            )
        self.append(rows)


class BucketedTable:
    """A table that supports upserts, partitioned according to a ``PartitionLayout``.

    A load reads and rewrites only the affected partitions. The bucket count scales with table size,
    so partition size and the cost of updating one key stay roughly constant.
    ``fmt`` applies only to new tables; existing tables use the format in their layout metadata.

    New partitions are written once to a staging directory, then renamed into place. Replaced partitions
    are archived under ``_replaced``, which is never read and should have a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str] = (),
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._by = bucket_by
        self._fmt = fmt
        self._date = None
        self._root = StoragePath(spark, path)

    def exists(self) -> bool:
        return (self._root / LAYOUT_FILE).exists() or (
            self._root / PENDING_FILE
        ).exists()

    def layout(self) -> PartitionLayout:
        manifest = self._pending_swap()
        staged_json = (
            (self._root / manifest["staged"] / LAYOUT_FILE).read_text()
            if manifest
            else ""
        )
        layout_json = staged_json or (self._root / LAYOUT_FILE).read_text()
        if not layout_json:
            raise FileNotFoundError(f"no table at {self.path}")
        return PartitionLayout.from_json(layout_json)

    def read(self) -> DataFrame:
        return self._read_folders(None)

    def read_candidates(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to."""
        return self._read_folders(self._folders_of(rows))

    def create(self, rows: DataFrame, like: BucketedTable | None = None) -> None:
        """Create the table from its initial load.

        Rows derived from the table ``like`` by row-wise transformations are already grouped by its
        buckets. The new table then reuses that bucketing, which avoids a shuffle.
        """
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        if like is None:
            bucket_by = self._by or get_route_columns(rows.columns)
            buckets = estimate_bucket_count(rows, bool(self._date))
            layout = PartitionLayout(
                rows.schema, self._fmt, self._date, bucket_by, buckets
            )
        else:
            layout = replace(like.layout(), schema=rows.schema, fmt=self._fmt)
        (self._root / LAYOUT_FILE).write_text(layout.to_json())
        layout.write(rows, self._root, regroup=like is None)

    def append(self, rows: DataFrame) -> None:
        if self.exists():
            self._prepare(rows).write(rows, self._root)
        else:
            self.create(rows)

    def append_new(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append rows with new keys, using null-safe comparison. The key must determine a row's partition."""
        self.append(
            anti_join_by_key(rows, self.read_candidates(rows), key)
            if self.exists()
            else rows
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Replace existing rows with matching keys and insert the rest. The key must determine a row's partition.

        ``scope`` may include keys that are absent from ``rows``; existing rows with those keys are deleted.
        """
        scope = rows if scope is None else scope
        self.merge(
            rows,
            lambda existing, incoming: anti_join_by_key(
                existing, scope, key
            ).unionByName(incoming),
            scope,
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        scope: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` (or ``scope``, if given) with ``merge_fn(existing, rows)``.

        A missing table is created from ``rows``. The input is evaluated more than once, so it must be deterministic.
        """
        if not self.exists():
            self.create(rows)
            return
        layout = self._prepare(rows)
        affected_partitions = self._folders_of(rows if scope is None else scope)
        if not affected_partitions:
            return
        with self._replacing(affected_partitions, layout) as staging_dir:
            layout.write(
                merge_fn(self._read_folders(affected_partitions), rows), staging_dir
            )
            if not set(layout.folders(staging_dir)) <= set(affected_partitions):
                raise RuntimeError(
                    f"the load for {self.path} changed while it was being read"
                )
            bytes_written = staging_dir.size()
        if bytes_written > MAX_BUCKET_GROWTH_FACTOR * get_bucket_bytes(
            self.spark
        ) * len(affected_partitions):
            self._divide_if_outgrown(layout)

    def rewrite(self, fmt: str | None = None, buckets: int | None = None) -> None:
        """Rewrite the table with a new format or bucket count, committing only if the copy matches the original."""
        self._finish_swap()
        old_layout = self.layout()
        new_layout = replace(
            old_layout, fmt=fmt or old_layout.fmt, buckets=buckets or old_layout.buckets
        )
        if new_layout == old_layout:
            return
        with self._replacing(old_layout.folders(self._root), new_layout) as staging_dir:
            new_layout.write(
                self.read(),
                staging_dir,
                regroup=new_layout.buckets != old_layout.buckets,
            )
            if mismatch := find_mismatched_keys(
                self.read(), new_layout.read(staging_dir), old_layout.by
            ).head():
                raise RuntimeError(
                    f"the rewritten {self.path} differs from the stored one at {mismatch}"
                )
            (staging_dir / LAYOUT_FILE).write_text(new_layout.to_json())

    def _divide_if_outgrown(self, layout: PartitionLayout) -> None:
        """Rebucket if partitions are too large. Use the median size, since more buckets cannot split a hot key."""
        sizes = sorted(
            (self._root / partition).size() for partition in layout.folders(self._root)
        )
        growth_factor = sizes[(len(sizes) - 1) // 2] // get_bucket_bytes(self.spark)
        if (
            growth_factor >= MAX_BUCKET_GROWTH_FACTOR
            and 2 * len(sizes) > layout.buckets
        ):
            self.rewrite(buckets=layout.buckets * growth_factor)

    def _prepare(self, rows: DataFrame) -> PartitionLayout:
        self._finish_swap()
        layout = self.layout()
        existing_types = {
            field.name: field.dataType.simpleString() for field in layout.schema
        }
        if dict(rows.dtypes) != existing_types:
            raise ValueError(
                f"{self.path} has columns {existing_types}, but the load has {dict(rows.dtypes)}"
            )
        return layout

    @contextmanager
    def _replacing(
        self, partitions: Sequence[str], layout: PartitionLayout
    ) -> Iterator[StoragePath]:
        """Yield a staging directory whose contents atomically replace the given partitions.

        Writing the pending manifest commits the load. If the subsequent renames are interrupted,
        readers load the remaining partitions from staging, and the next write completes the swap.
        """
        staging_dir = OwnedFolder.create(self._root / STAGING, "load")
        try:
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise
        written = layout.folders(staging_dir)
        manifest = {
            "staged": f"{STAGING}/{staging_dir.name}",
            "filled": written,
            "emptied": sorted({*partitions} - {*written}),
        }
        (self._root / PENDING_FILE).write_text(json.dumps(manifest))
        self._finish_swap()
        staging_dir.remove()

    def _pending_swap(self) -> dict | None:
        return json.loads((self._root / PENDING_FILE).read_text() or "null")

    def _finish_swap(self) -> None:
        if not (manifest := self._pending_swap()):
            return
        staging_dir = self._root / manifest["staged"]
        archive_dir = self._root / manifest["staged"].replace(STAGING, REPLACED)
        for name in (*manifest["emptied"], *manifest["filled"], LAYOUT_FILE):
            target_path = self._root / name
            staged_path = staging_dir / name
            is_staged = staged_path.exists()
            if (is_staged or name in manifest["emptied"]) and target_path.exists():
                target_path.move_to(archive_dir / name.replace("/", ","))
            if is_staged:
                staged_path.move_to(target_path)
        (self._root / PENDING_FILE).move_to(archive_dir / PENDING_FILE)

    def _folders_of(self, rows: DataFrame) -> list[str]:
        return sorted(
            partition
            for (partition,) in rows.select(self.layout().folder()).distinct().collect()
        )

    def _read_folders(self, partitions: Iterable[str] | None) -> DataFrame:
        layout = self.layout()
        manifest = self._pending_swap()
        if not manifest:
            return layout.read(self._root, partitions)
        staging_dir = self._root / manifest["staged"]
        live_partitions = {*layout.folders(self._root)} - {
            *layout.folders(staging_dir),
            *manifest["emptied"],
        }
        live_df = layout.read(
            self._root,
            live_partitions if partitions is None else live_partitions & {*partitions},
        )
        return live_df.union(layout.read(staging_dir, partitions))


class RouteTable(BucketedTable):
    """A table bucketed and sorted by route. Reading a route scans one bucket and skips other routes' row groups."""

    def read(self, routes: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``AAA-BBB`` routes, or all routes by default."""
        layout = self.layout()
        if (
            routes is None
            or layout.date
            or tuple(layout.by) != get_route_columns(layout.schema.names)
        ):
            return select_routes(super().read(), routes)
        partitions = {
            f"{BUCKET}={zlib.crc32(label.encode()) % layout.buckets}"
            for label in routes
        }
        return select_routes(self._read_folders(partitions), routes)

    def read_routes_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows for every route in ``rows``."""
        route_key = self.layout().by
        return join_by_key(
            self.read_candidates(rows),
            rows.select(*route_key).distinct(),
            route_key,
            "left_semi",
        )

    def replace_routes(self, rows: DataFrame, scope: DataFrame | None = None) -> None:
        """Overwrite the routes in ``rows`` (or ``scope``, if given), leaving other routes unchanged."""
        self.upsert(rows, get_route_columns(rows.columns), scope)


class MonthPartitionedTable(BucketedTable):
    """A table partitioned by the month of a date column, so loading recent days does not touch older partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: str,
        bucket_by: Sequence[str] = ROUTE,
        fmt: str = "parquet",
    ):
        super().__init__(spark, path, bucket_by, fmt)
        self._date = date

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows for exactly the dates in ``rows``. Distinct dates are few enough to collect."""
        month_partition = self.layout().month_folder().alias("folder")
        dates = (
            rows.select(self._date)
            .distinct()
            .select(self._date, month_partition)
            .toArrow()
        )
        existing = self._read_folders(self._folders_in({*dates["folder"].to_pylist()}))
        if dates.num_rows and not dates[self._date].null_count:
            # The range filter is redundant, but it lets the scan skip files outside the range.
            epoch_days = dates[self._date].cast("int32").to_pylist()
            min_date, max_date = (
                F.date_from_unix_date(F.lit(agg_fn(epoch_days)))
                for agg_fn in (min, max)
            )
            existing = existing.filter(F.col(self._date).between(min_date, max_date))
        dates_df = F.broadcast(self.spark.createDataFrame(dates).select(self._date))
        return join_by_key(existing, dates_df, [self._date], "left_semi")

    def _folders_in(self, months: Iterable[str]) -> list[str]:
        buckets = range(self.layout().buckets)
        return [f"{month}/{BUCKET}={bucket}" for month in months for bucket in buckets]


class VersionedFolder:
    """A folder of numbered versions for outputs that are fully rebuilt, such as models.

    Writing a new version does not affect readers of older ones, and incomplete versions are never read.
    """

    _PREFIX = "version-"
    _MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)

    def latest(self) -> StoragePath | None:
        versions = (
            self._folder / name for name in reversed(self._folder.names(self._PREFIX))
        )
        return next(
            (version for version in versions if (version / self._MARKER).exists()), None
        )

    @contextmanager
    def new(self) -> Iterator[StoragePath]:
        """Yield the path of the next version and mark it complete if the block succeeds."""
        names = self._folder.names(self._PREFIX)
        version_number = int(names[-1].removeprefix(self._PREFIX)) + 1 if names else 1
        version = self._folder / f"{self._PREFIX}{version_number:06d}"
        yield version
        (version / self._MARKER).write_text("")

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version and return a DataFrame that reads from it."""
        with self.new() as version:
            rows.write.parquet(version.path)
        return self._folder.spark.read.schema(rows.schema).parquet(version.path)

    def read(self) -> DataFrame:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished version in {self._folder.path}")
        return self._folder.spark.read.parquet(version.path)
