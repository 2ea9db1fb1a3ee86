"""Data quality checks that determine whether a route's batch of quotes can be written.

All checks use null-safe equality and exact string comparison.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.functions.conditions import all_not_null, first_matching_reason
from fareloom.operators.joins import broadcast_if_small, join_by_key
from fareloom.schema import FARE_COLUMNS, FARES, QUOTE_FIELDS, ROUTE, ROUTE_DATE


def validate_routes(
    quotes: DataFrame,
    route_cols: Sequence[str] = ROUTE,
    key: Sequence[str] = ("departure_date",),
    required_cols: Mapping[str, str] = FARE_COLUMNS,
    compare_cols: Sequence[str] = QUOTE_FIELDS,
) -> DataFrame:
    """Return one row per route with its counts, its ``status`` and the first failed check as ``reason``.

    The checks are, in order: duplicate rows on ``compare_cols``, duplicate keys, and nulls in each of
    ``required_cols`` (keyed by display name). A single scan feeds three successively coarser aggregations.
    """
    key_cols = list(dict.fromkeys([*route_cols, *key]))
    row_cols = list(dict.fromkeys([*key_cols, *compare_cols, *required_cols.values()]))
    null_count_cols = {f"null_{column}": column for column in required_cols.values()}
    row_count = F.col("copies")
    key_stats = (
        quotes.groupBy(*row_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count - 1).alias("repeats"),
            *(
                F.sum(F.when(F.isnull(column), row_count).otherwise(0)).alias(name)
                for name, column in null_count_cols.items()
            ),
        )
    )
    route_stats = key_stats.groupBy(*route_cols).agg(
        F.sum("rows").alias("total_rows"),
        F.sum("repeats").alias("duplicate_rows"),
        F.count_if(F.col("rows") > 1).alias("duplicate_dates"),
        *(F.sum(name).alias(name) for name in null_count_cols),
    )
    reason = first_matching_reason(
        {
            "duplicate_rows": F.col("duplicate_rows") > 0,
            "duplicate_keys": F.col("duplicate_dates") > 0,
            **{
                f"null:{name}": F.col(f"null_{column}") > 0
                for name, column in required_cols.items()
            },
        }
    )
    return route_stats.withColumns(
        {
            "status": F.when(reason.isNull(), "passed").otherwise("failed"),
            "reason": reason,
        }
    )


def filter_passed_routes(
    quotes: DataFrame, report: DataFrame, route_cols: Sequence[str] = ROUTE
) -> DataFrame:
    """Return the quotes for routes that passed validation."""
    passed_routes = report.filter(F.col("status") == "passed").select(*route_cols)
    return join_by_key(
        quotes, broadcast_if_small(passed_routes), route_cols, "left_semi"
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ROUTE
) -> DataFrame:
    """Return ``total_rows`` and each column's null count as ``null_<column>`` per group."""
    null_counts = (
        F.count_if(F.isnull(column)).alias(f"null_{column}") for column in columns
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("total_rows"), *null_counts)


def duplicate_keys(quotes: DataFrame, key: Sequence[str] = ROUTE_DATE) -> DataFrame:
    """Return duplicate keys, flagging those whose rows have conflicting fares."""
    fare_versions = (
        quotes.groupBy(*key, *FARES, "quote_id")
        .agg(F.count("*").alias("copies"))
        .groupBy(*key, *FARES)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("ids"))
    )
    return (
        fare_versions.groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("ids").alias("quote_ids"),
            F.count("*").alias("fare_versions"),
            (F.count("*") > 1).alias("is_conflict"),
            F.min("economy").alias("min_economy"),
            F.max("economy").alias("max_economy"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_schema_mismatches(df: DataFrame, expected_schema: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Reads no data."""
    actual_types = dict(df.dtypes)
    mismatches = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return mismatches


def find_class_inversions(quotes: DataFrame) -> DataFrame:
    """Find fares priced below the nearest lower class with a non-null fare in the same quote."""
    fare_classes = list(FARE_COLUMNS.items())
    class_pairs = []
    for index, (class_name, fare_col) in enumerate(fare_classes[1:], 1):
        lower_classes = fare_classes[index - 1 :: -1]
        class_pairs.append(
            F.struct(
                F.lit(class_name).alias("higher_class"),
                first_matching_reason(
                    {
                        lower_class: F.isnotnull(column)
                        for lower_class, column in lower_classes
                    }
                ).alias("lower_class"),
                F.coalesce(*(column for _, column in lower_classes)).alias(
                    "lower_fare"
                ),
                F.col(fare_col).alias("higher_fare"),
            )
        )
    # Deduplicate after filtering, so only the few inversions are shuffled.
    return (
        quotes.select("quote_id", *ROUTE_DATE, F.inline(F.array(*class_pairs)))
        .filter(F.col("higher_fare") < F.col("lower_fare"))
        .select(
            "quote_id",
            "higher_class",
            "lower_class",
            *ROUTE_DATE,
            "lower_fare",
            "higher_fare",
        )
        .distinct()
    )


def find_coverage_gaps(quotes: DataFrame) -> DataFrame:
    """Find departure date ranges with no complete quote, between covered dates of the same route and year."""
    daily_coverage = (
        quotes.filter(all_not_null(*ROUTE_DATE))
        .groupBy(*ROUTE_DATE)
        .agg(F.bool_or(all_not_null(*FARES)).alias("covered"))
    )
    route_year_window = Window.partitionBy(*ROUTE, "year").orderBy("departure_date")
    numbered = daily_coverage.withColumn("year", F.year("departure_date")).withColumn(
        "day_no", F.row_number().over(route_year_window)
    )
    previous_date = F.lag("departure_date").over(route_year_window)
    gaps = numbered.filter("covered").select(
        *ROUTE,
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("departure_date", 1).alias("gap_end"),
        (F.datediff("departure_date", previous_date) - 1).alias("gap_days"),
        (F.col("day_no") - F.lag("day_no").over(route_year_window) - 1).alias(
            "incomplete_days"
        ),
    )
    return gaps.filter(F.col("gap_days") > 0)
