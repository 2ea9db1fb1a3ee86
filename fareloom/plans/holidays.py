"""Queries for holiday calendars, holiday enrichment and the effect of holidays on prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.lake import Lake
from fareloom.jobs.restatement import get_corrected_rows, restate_holidays
from fareloom.jobs.silver import build_enriched
from fareloom.operators import holidays, trends
from fareloom.schema import ROUTE_DATE
from fareloom.sources.inputs import Inputs
from fareloom.sources.lookups import Lookups

CALENDAR_YEARS = range(2019, 2026)


def holiday_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quoted departures that fall on a public holiday at either end of their route."""
    inputs = Inputs(spark, data_dir)
    holiday_quotes = holidays.holiday_rows(
        holidays.enrich_holidays(inputs.quotes, inputs.lookups)
    )
    return holiday_quotes.select(*ROUTE_DATE, "is_holiday_route", "holiday_name")


def verified_to_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every quote to the enriched table with holiday flags and names for its origin and destination."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.new(spark)
    build_enriched(lake, inputs.lookups, source=inputs.path("fare_quotes"))
    return lake.enriched.read().drop("fetched_at")


def holiday_calendar_from_rules(
    spark: SparkSession, data_dir: str, years: Sequence[int] = CALENDAR_YEARS
) -> DataFrame:
    """Generate the holiday calendar for countries that publish rules instead of dates."""
    return holidays.holiday_calendar(
        Inputs(spark, data_dir).table("holiday_rules"), years
    )


def restate_enriched_holidays(
    spark: SparkSession, data_dir: str, years: Sequence[int] = CALENDAR_YEARS
) -> DataFrame:
    """Enrich quotes from rules only, restate them for one-off and substitute holidays, and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.new(spark)
    airports = inputs.table("airports")
    rules = inputs.table("holiday_rules")
    rule_lookups = Lookups(
        airports, lake.holiday_calendar.write(holidays.holiday_calendar(rules, years))
    )
    lake.enriched.append(
        holidays.enrich_holidays(inputs.quotes.distinct(), rule_lookups)
    )
    restated_lookups = restate_holidays(
        lake, airports, rules, inputs.table("holiday_dates"), years
    )
    name_cols = [
        *holidays.HOLIDAY_NAME_COLUMNS,
        "holiday_name",
        "previous_holiday_name",
    ]
    return get_corrected_rows(lake, restated_lookups).select(
        "quote_id", *ROUTE_DATE, *name_cols, "is_substitute"
    )


def route_holiday_calendar(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return each quoted route's origin and destination holidays in ``year``."""
    inputs = Inputs(spark, data_dir)
    return holidays.route_holidays(inputs.quotes, inputs.lookups, year)


def holiday_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holiday's price premium over non-holiday departures for the same route and month."""
    inputs = Inputs(spark, data_dir)
    return trends.holiday_premiums(inputs.observations, inputs.lookups)


def holiday_proximity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price changes in the week before and after a holiday, to calibrate the forecast's holiday adjustment."""
    inputs = Inputs(spark, data_dir)
    return trends.holiday_proximity(inputs.observations, inputs.lookups)
