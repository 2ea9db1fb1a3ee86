"""Read raw service responses that an external tool partitioned by year, route and month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.conditions import first_matching_reason
from fareloom.sources.file_trees import read_files
from fareloom.sources.files import StoragePath

# Patterns that extract the year, route and month from a file path relative to the root.
# Matches case-insensitively at any depth, with "=" or ":", e.g. feed/year=2024/route=LHR-CDG/month=7/.
LENIENT_PATH_PATTERN = (
    r"(?i)([0-9]{4})/route[=:]([^/]+)/month[=:](0?[1-9]|1[0-2])/[^/]+\z"
)
# Matches only paths of the form raw/fares-2024/route:LHR-CDG/Month=07/.
STRICT_PATH_PATTERN = (
    r"\Araw/fares-([0-9]{4})/route:([^/]+)/Month=(0[1-9]|1[0-2])/[^/]+\z"
)

PATH_COLUMNS = ("route_label", "folder_year", "folder_month")


@dataclass(frozen=True)
class RouteFolders:
    """Reader for the files under ``root``. As in Spark, names starting with "_" or "." are ignored."""

    root: str
    pattern: str = LENIENT_PATH_PATTERN

    def read(
        self,
        spark: SparkSession,
        routes: Sequence[str] | None,
        years: Sequence[int],
        scratch: StoragePath,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``status`` of each file, and the non-blank lines of the 'loaded' files.

        The other statuses are 'misfiled', 'other_year' and 'unreadable'; files for other routes are
        omitted. Each file is read in full or not at all, and only once: contents are materialized in ``scratch``.
        """
        year, label, month = (
            F.nullif(F.regexp_extract("file", self.pattern, group), F.lit(""))
            for group in (1, 2, 3)
        )
        partition_cols = dict(
            zip(PATH_COLUMNS, (label, year.cast("int"), month.cast("int")))
        )
        route_filter = F.lit(True) if routes is None else label.isin(list(routes))
        year_filter = partition_cols["folder_year"].isin(list(years))
        contents = read_files(
            StoragePath(spark, self.root), route_filter & year_filter, scratch
        )
        files = contents.filter(route_filter | label.isNull()).withColumns(
            partition_cols
        )
        status_conditions = {
            "misfiled": F.isnull("route_label"),
            "other_year": ~year_filter,
            "unreadable": F.isnull("text"),
            "loaded": F.lit(True),
        }

        lines = files.select(
            *PATH_COLUMNS,
            "file",
            F.explode(F.split("text", r"[\r\n]+")).alias("payload")
        )
        lines = lines.filter(F.col("payload").rlike(r"(?U)\S")).withColumn(
            "line_id", F.xxhash64("file", "payload")
        )
        return (
            files.select(
                "file",
                *PATH_COLUMNS,
                first_matching_reason(status_conditions).alias("status")
            ),
            lines,
        )
