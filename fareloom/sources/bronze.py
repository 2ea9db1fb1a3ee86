"""The bronze layer: raw service responses in JSON Lines files, unchanged and unvalidated.

Readers return *lines*: ``line_id``, ``route_label``, ``folder_year``, ``folder_month``, the response
text as ``payload``, the source ``file``, and a ``damaged`` flag for records that are corrupt on disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.joins import anti_join_by_key
from fareloom.sources.files import StoragePath, create_append_writer
from fareloom.sources.literals import create_literal_table
from fareloom.sources.tables import select_routes

LINE_KEY = ("line_id", "route_label", "folder_year", "folder_month")
LINES_SCHEMA = """line_id bigint, route_label string, folder_year int, folder_month int, payload string,
    file string, damaged boolean"""
RECORD_SCHEMA = "struct<line_id: bigint, route_label: string, payload: string>"
TEXT_SCHEMA = "value string, year int, month int"
ROUTE_LABEL_PATTERN = r'\A\{"line_id":-?[0-9]+,"route_label":"([^"\\]+)"'


def land_lines(lines: DataFrame, path: str) -> None:
    """Append lines to ``year=2024/month=07`` folders.

    Each stored line carries its route label and id beside the untouched response. That keeps a
    response traceable, and a restart able to tell what has landed, without a folder and a tiny
    file for every route and month. A busy month is written by many tasks.
    """
    records = lines.select(
        "line_id",
        "route_label",
        "payload",
        F.col("folder_year").alias("year"),
        F.lpad(F.col("folder_month").cast("string"), 2, "0").alias("month"),
    )
    create_append_writer(records.hint("rebalance", "year", "month")).partitionBy(
        "year", "month"
    ).json(path)


def land_new_lines(lines: DataFrame, path: str) -> None:
    """Append lines that are not already stored, scanning only the matching year and month partitions."""
    spark = lines.sparkSession
    if StoragePath(spark, path).holds_data():
        years, months = lines.agg(
            F.collect_set("folder_year"), F.collect_set("folder_month")
        ).first()
        lines = anti_join_by_key(
            lines, read_lines(spark, path, years=years, months=months), LINE_KEY
        )
    land_lines(lines, path)


def read_lines(
    spark: SparkSession,
    path: str,
    routes: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Read bronze lines in a single scan, pruning partitions by year and month. Missing paths yield no rows.

    Corrupt lines with no recoverable route label are returned regardless of the route filter.
    """
    if not StoragePath(spark, path).holds_data():
        return create_literal_table(spark, LINES_SCHEMA)
    lines = filter_lines(
        parse_bronze_records(spark.read.schema(TEXT_SCHEMA).text(path)),
        None,
        years,
        months,
    )
    return (
        lines
        if routes is None
        else lines.filter(
            F.col("route_label").isin(list(routes)) | F.isnull("route_label")
        )
    )


def parse_bronze_records(text_df: DataFrame) -> DataFrame:
    """Parse ``TEXT_SCHEMA`` rows into lines. Malformed records are flagged ``damaged``, with raw text as payload."""
    # Parse as a JSON array so that trailing content after the first record is an error instead of being ignored.
    parsed = F.from_json(
        F.concat(F.lit("["), "value", F.lit("]")), f"array<{RECORD_SCHEMA}>"
    )
    parsed_df = text_df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.explode(F.array(parsed)).alias("records"),
    )
    record = F.get("records", 0)
    is_valid = (
        (F.array_size("records") == 1)
        & record["line_id"].isNotNull()
        & record["payload"].isNotNull()
    )
    recovered_label = F.nullif(
        F.regexp_extract("value", ROUTE_LABEL_PATTERN, 1), F.lit("")
    )
    return parsed_df.select(
        F.when(is_valid, record["line_id"])
        .otherwise(F.xxhash64("file", "value"))
        .alias("line_id"),
        F.when(is_valid, record["route_label"])
        .otherwise(recovered_label)
        .alias("route_label"),
        F.col("year").alias("folder_year"),
        F.col("month").alias("folder_month"),
        F.when(is_valid, record["payload"]).otherwise(F.col("value")).alias("payload"),
        "file",
        (~is_valid).alias("damaged"),
    )


def with_default_file_metadata(lines: DataFrame) -> DataFrame:
    """Add ``file`` (null) and ``damaged`` (false) if missing, as they are for lines read from a table."""
    defaults = {"file": F.lit(None).cast("string"), "damaged": F.lit(False)}
    return lines.withColumns(
        {name: value for name, value in defaults.items() if name not in lines.columns}
    )


def filter_lines(
    lines: DataFrame,
    routes: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Filter lines by route and by partition year and month. ``None`` disables a filter."""
    for col_name, allowed_values in (("folder_year", years), ("folder_month", months)):
        if allowed_values is not None:
            lines = lines.filter(F.col(col_name).isin(list(allowed_values)))
    return select_routes(lines, routes)
