"""Streaming jobs for the silver layer: flattening, enrichment and data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.operators.holidays import enrich_holidays
from fareloom.operators.joins import join_by_key
from fareloom.operators.responses import flatten_quotes, parse_lines
from fareloom.operators.star import with_airport_names
from fareloom.schema import FARES, QUOTE_FIELDS, ROUTE, ROUTE_DATE
from fareloom.sources.bronze import LINE_KEY, with_default_file_metadata
from fareloom.sources.lookups import Lookups
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.streaming.job import (
    ARRIVAL_DAY,
    StreamJob,
    merge_batch_idempotently,
    deduplicate_batch,
)

ROUTE_HOLIDAY_COLUMNS = ("is_holiday_route", "holiday_name")


def flatten_arriving_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Parse raw lines, appending flattened quotes to ``quotes`` and malformed lines to ``quarantine``."""
    parsed = parse_lines(with_default_file_metadata(lines))
    flattened = flatten_quotes(parsed, ["line_id", "route_label"])
    quotes = flattened.select("line_id", "quote_no", "route_label", *QUOTE_FIELDS)
    malformed = parsed.filter(~F.col("is_response")).select(
        *LINE_KEY, "reason", "payload", "file"
    )
    return (
        StreamJob(lines.sparkSession, folder)
        .append("quotes", quotes)
        .append("quarantine", malformed)
    )


def enrich_arriving_quotes(
    quotes: DataFrame, lookups: Lookups, folder: str
) -> StreamJob:
    """Append quotes with holiday and airport names to ``enriched``, dropping duplicates however late they arrive."""
    job = StreamJob(quotes.sparkSession, folder)
    table = job.date_table("enriched", ARRIVAL_DAY)

    def enrich_batch(batch: DataFrame, _: int) -> None:
        enriched = enrich_holidays(deduplicate_batch(batch, table, "quote_id"), lookups)
        table.append(
            with_airport_names(
                enriched.select(*batch.columns, *ROUTE_HOLIDAY_COLUMNS),
                lookups.airports,
            )
        )

    quote_stream = quotes.select(
        "quote_id", *QUOTE_FIELDS, F.to_date("fetched_at").alias(ARRIVAL_DAY)
    )
    return job.each_batch("enriched", quote_stream, enrich_batch)


def track_route_quality(quotes: DataFrame, folder: str) -> StreamJob:
    """Maintain each route's validation result and first failure time in ``route_status``.

    A date counts as duplicated from its second-earliest fetch, and late data can move that time earlier.
    ``route_dates`` therefore stores a fixed-size summary per route and date that can be merged in any
    order. Route status is updated incrementally from the deltas for only the dates in the batch.
    """
    job = StreamJob(quotes.sparkSession, folder)
    dates_table = job.date_table("route_dates", "departure_date")
    status_table = job.route_table("route_status")

    def update_route_status(batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(job.spark) as scratch:
            batch_summaries = materialize(
                _merge_date_summaries(_to_date_summaries(batch, batch_id)), scratch
            )
            merge_batch_idempotently(
                dates_table,
                batch_summaries,
                ROUTE_DATE,
                batch_id,
                _merge_date_summaries,
            )
            deltas = materialize(
                _aggregate_route_status(
                    _compute_date_deltas(
                        batch_summaries, dates_table.read_candidates(batch_summaries)
                    )
                ),
                scratch,
            )
            merge_batch_idempotently(
                status_table, deltas, ROUTE, batch_id, _aggregate_route_status
            )

    return job.each_batch(
        "route_status",
        quotes.select(*ROUTE_DATE, *FARES, "fetched_at"),
        update_route_status,
    )


def _to_date_summaries(quotes: DataFrame, batch_id: int) -> DataFrame:
    is_incomplete = ~all_not_null(*FARES)
    return quotes.select(
        *ROUTE_DATE,
        F.lit(1).alias("rows"),
        is_incomplete.cast("int").alias("incomplete_rows"),
        F.when(is_incomplete, F.col("fetched_at")).alias("incomplete_at"),
        F.col("fetched_at").alias("first_at"),
        F.when(F.lit(False), F.col("fetched_at")).alias("second_at"),
        F.lit(batch_id).alias("batch_id"),
    )


def _merge_date_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per route and date.

    The merged ``second_at`` is the earlier of the minimum ``second_at`` and the second-earliest ``first_at``.
    """
    window = Window.partitionBy(*ROUTE_DATE).orderBy("first_at")
    # Spark keeps only two rows per key in each task before it shuffles for this window.
    second_earliest = summaries.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") == 2
    )
    return (
        summaries.unionByName(
            second_earliest.select(*ROUTE_DATE, F.col("first_at").alias("second_at")),
            True,
        )
        .groupBy(*ROUTE_DATE)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "incomplete_rows")),
            *(
                F.min(name).alias(name)
                for name in ("incomplete_at", "first_at", "second_at")
            ),
            F.max("batch_id").alias("batch_id"),
        )
    )


def _compute_date_deltas(
    batch_summaries: DataFrame, date_totals: DataFrame
) -> DataFrame:
    """Compute the route status delta for each date in a batch. ``date_totals`` must already include the batch."""
    failed_at = F.least("incomplete_at", "second_at").alias("failed_at")
    joined = join_by_key(
        batch_summaries,
        date_totals.select(*ROUTE_DATE, F.col("rows").alias("all_rows"), failed_at),
        ROUTE_DATE,
    )
    is_new_duplicate = (F.col("all_rows") > 1) & (
        F.col("all_rows") - F.col("rows") <= 1
    )
    return joined.withColumns(
        {"total_rows": F.col("rows"), "duplicate_dates": is_new_duplicate.cast("int")}
    )


def _aggregate_route_status(parts: DataFrame) -> DataFrame:
    failed_at = F.min("failed_at")
    return parts.groupBy(*ROUTE).agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "duplicate_dates", "incomplete_rows")
        ),
        F.when(failed_at.isNull(), "passed").otherwise("failed").alias("status"),
        failed_at.alias("failed_at"),
        F.max("batch_id").alias("batch_id"),
    )
