"""Restate the enriched table and star schema after a holiday calendar change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.jobs.gold import export_fact, load_holidays
from fareloom.jobs.lake import Lake
from fareloom.operators.holidays import (
    HOLIDAY_NAME_COLUMNS,
    build_holiday_calendar,
    enrich_holidays,
    with_calendar_value,
)
from fareloom.operators.joins import broadcast_if_small, join_by_key
from fareloom.schema import HOLIDAY_FIELDS, ROUTE_DATE
from fareloom.sources.files import StoragePath
from fareloom.sources.lookups import Lookups
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.sources.tables import RouteTable


def restate_holidays(
    lake: Lake,
    airports: DataFrame,
    rules: DataFrame,
    one_offs: DataFrame,
    years: Sequence[int] | None = None,
) -> Lookups:
    """Write the full holiday calendar, restate the enriched table, and return the airport and calendar lookups.

    ``years`` defaults to the years of the stored departures. Changed route dates are first recorded in
    ``holiday_corrections``, then only their buckets are rewritten, atomically. The job is therefore
    idempotent and safe to rerun after an interruption.
    """
    enriched = lake.enriched.read()
    key = _departure_key(lake)
    years = years or enriched.agg(F.collect_set(F.year("departure_date"))).first()[0]
    lookups = Lookups(
        airports,
        lake.holiday_calendar.write(build_holiday_calendar(rules, years, one_offs)),
    )

    with scratch_folder(lake.spark) as scratch:
        previous_name = F.max("previous_holiday_name").alias("previous_holiday_name")
        corrections = materialize(
            _find_stale_holiday_rows(enriched, key, lookups)
            .groupBy(*key)
            .agg(previous_name),
            scratch,
        )
        lake.holiday_corrections.upsert(corrections, key)
        _reenrich_holidays(lake.enriched, corrections, lookups)
    return lookups


def restate_star_schema(lake: Lake, lookups: Lookups) -> None:
    """Update the fact table, and its export if one exists, with the holidays in ``lookups``.

    New holidays are loaded into the dimension before the fact table references them, and unreferenced
    holidays keep their keys. Only buckets and export files with changed rows are rewritten. The job is
    idempotent and safe to rerun after an interruption.
    """
    with scratch_folder(lake.spark) as scratch:
        corrections = materialize(
            _find_stale_holiday_rows(lake.fact.read(), ROUTE_DATE, lookups).distinct(),
            scratch,
        )
        if not corrections.isEmpty():
            load_holidays(lake, corrections)
            _reenrich_holidays(lake.fact, corrections, lookups)
    # Check for the folder itself: an interrupted restatement may have left it empty.
    if StoragePath(lake.spark, lake.export.path).exists():
        export_fact(lake)


def get_corrected_rows(lake: Lake, lookups: Lookups) -> DataFrame:
    """Return the corrected enriched rows with ``previous_holiday_name`` and an ``is_substitute`` holiday flag."""
    corrections = lake.holiday_corrections.read()
    corrected = join_by_key(
        lake.enriched.read(),
        broadcast_if_small(corrections),
        _departure_key(lake),
        "inner",
    )
    is_substitute = (
        F.col("origin_is_substitute") | F.col("destination_is_substitute")
    ).eqNullSafe(True)
    flagged = with_calendar_value(corrected, *lookups, "is_substitute")
    return flagged.select(*corrected.columns, is_substitute.alias("is_substitute"))


def _find_stale_holiday_rows(
    df: DataFrame, key: Sequence[str], lookups: Lookups
) -> DataFrame:
    """Return the key, current holidays and ``previous_holiday_name`` of rows that differ from the calendar."""
    previous_columns = [
        F.struct(*HOLIDAY_NAME_COLUMNS).alias("before"),
        F.col("holiday_name").alias("previous_holiday_name"),
    ]
    reenriched = enrich_holidays(df.select(*key, *previous_columns), lookups)
    return reenriched.filter(F.struct(*HOLIDAY_NAME_COLUMNS) != F.col("before")).drop(
        "before"
    )


def _reenrich_holidays(
    table: RouteTable, corrections: DataFrame, lookups: Lookups
) -> None:
    table.merge(
        table.read(),
        lambda df, _: enrich_holidays(df.drop(*HOLIDAY_FIELDS), lookups),
        corrections,
    )


def _departure_key(lake: Lake) -> list[str]:
    return list(dict.fromkeys([*lake.enriched.layout().by, *ROUTE_DATE]))
