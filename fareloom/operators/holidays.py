"""Build public holiday calendars and join them to route origins and destinations.

An airport uses its country's holidays. A null or unknown airport has no holidays.
"""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import (
    SUNDAY,
    try_make_date,
    easter_sunday,
    nth_weekday_of_month,
)
from fareloom.operators.joins import broadcast_if_small
from fareloom.schema import ROUTE
from fareloom.sources.lookups import (
    SUBSTITUTE_HOLIDAY_COUNTRIES,
    Lookups,
    load_builtin_airports,
    load_builtin_holiday_rules,
    load_builtin_one_off_holidays,
)
from fareloom.sources.scratch import materialize

COUNTRY_DATE = ("country_code", "holiday_date")
HOLIDAY_NAME_COLUMNS = ("origin_holiday_name", "destination_holiday_name")
OBSERVED_SUFFIX = "(observed)"


def holiday_calendar(
    rules: DataFrame, years: Iterable[int], extra_dates: DataFrame | None = None
) -> DataFrame:
    """Expand fixed-date, weekday and Easter rules over ``years`` into one row per country and date.

    Invalid or inapplicable rules are skipped. Holidays on the same date are merged into one row,
    with names joined by '; ', so that joining the calendar never causes fan-out. ``extra_dates``
    adds one-off and substitute holidays.
    """
    year = F.col("year")
    rule_kind = F.col("rule_kind")
    is_active = year.between(
        F.coalesce("first_year", year), F.coalesce("last_year", year)
    )
    fixed_date = try_make_date(year, F.col("rule_month"), F.col("rule_day"))
    sunday_shift = F.when(F.dayofweek(fixed_date) == SUNDAY, F.col("sunday_shift"))
    date = (
        F.when(
            rule_kind == "fixed",
            _safe_date_add(fixed_date, F.coalesce(sunday_shift, F.lit(0))),
        )
        .when(
            rule_kind == "weekday",
            nth_weekday_of_month(
                year, F.col("rule_month"), F.col("day_of_week"), F.col("week_no")
            ),
        )
        .when(
            rule_kind == "easter",
            _safe_date_add(easter_sunday(year), F.col("easter_offset")),
        )
    )
    dates = (
        rules.withColumn("year", F.explode(F.lit(list(years)).cast("array<int>")))
        .filter(is_active)
        .select("country_code", date.alias("holiday_date"), "holiday_name")
    )
    if extra_dates is not None:
        dates = dates.union(extra_dates.select(*dates.columns))
    holiday_names = F.sort_array(F.collect_set("holiday_name"))
    return (
        dates.filter(all_not_null("holiday_date"))
        .groupBy(*COUNTRY_DATE)
        .agg(
            F.array_join(holiday_names, "; ").alias("holiday_name"),
            F.size(holiday_names).alias("holiday_count"),
        )
    )


def build_holiday_calendar(
    rules: DataFrame,
    years: Iterable[int],
    one_offs: DataFrame,
    substitute_countries: Sequence[str] | None = None,
) -> DataFrame:
    """Build a calendar of rule-based, one-off and substitute holidays, flagging the last with ``is_substitute``.

    One-off names override rule-based names on the same date. A fixed or one-off holiday on a weekend gets a
    substitute on the next non-holiday weekday. This applies to ``substitute_countries`` (all by default),
    except those whose holiday names already include ``OBSERVED_SUFFIX``.
    """
    years = list(years)
    fixed_dates = holiday_calendar(
        rules.filter(F.col("rule_kind") == "fixed"), years
    ).select(*COUNTRY_DATE)
    name = F.coalesce("one_off", "holiday_name")
    is_eligible = F.isnotnull("one_off") | F.isnotnull("is_fixed")
    days = (
        holiday_calendar(rules, years)
        .join(
            one_offs.select(*COUNTRY_DATE, F.col("holiday_name").alias("one_off")),
            list(COUNTRY_DATE),
            "full",
        )
        .join(
            fixed_dates.withColumn("is_fixed", F.lit(True)), list(COUNTRY_DATE), "left"
        )
        .select(
            "country_code",
            F.struct(
                "holiday_date", name.alias("holiday_name"), is_eligible.alias("earns")
            ).alias("day"),
        )
    )
    # Substitutes are assigned sequentially, so collect each country's holidays. The years bound the array size.
    country_calendars = days.groupBy("country_code").agg(
        F.sort_array(F.collect_list("day")).alias("days")
    )
    substitution_applies = ~F.exists(
        "days", lambda day: day["holiday_name"].contains(OBSERVED_SUFFIX)
    )
    if substitute_countries is not None:
        substitution_applies &= F.col("country_code").isin(list(substitute_countries))
    holidays = F.transform(
        "days",
        lambda day: _holiday_struct(day["holiday_date"], day["holiday_name"], False),
    )
    days_to_substitute = F.filter(
        "days",
        lambda day: substitution_applies
        & day["earns"]
        & _is_weekend(day["holiday_date"]),
    )
    calendar = holidays.cast(
        "array<struct<holiday_date: date, holiday_name: string, is_substitute: boolean>>"
    )
    return country_calendars.select(
        "country_code",
        F.inline(F.aggregate(days_to_substitute, calendar, _add_substitute_holiday)),
    )


def builtin_lookups(spark: SparkSession, years: Iterable[int]) -> Lookups:
    """Return the built-in airports and a materialized holiday calendar for ``years``."""
    holidays = build_holiday_calendar(
        load_builtin_holiday_rules(spark),
        years,
        load_builtin_one_off_holidays(spark),
        SUBSTITUTE_HOLIDAY_COUNTRIES,
    )
    return Lookups(load_builtin_airports(spark), materialize(holidays))


class BuiltinLookups:
    """A ``Lookups`` replacement for jobs that extends the built-in calendar on demand to the input's years."""

    def __init__(self, spark: SparkSession):
        self.airports = load_builtin_airports(spark)
        self._years: set[int] = set()
        self._lookups: Lookups | None = None

    def covering(self, df: DataFrame) -> Lookups:
        year = F.year("departure_date")
        years = set(
            df.filter(year.between(1, 9999)).agg(F.collect_set(year)).first()[0]
        )
        if self._lookups is None or not years <= self._years:
            self._years |= years
            self._lookups = builtin_lookups(
                self.airports.sparkSession, sorted(self._years)
            )
        return self._lookups


def build_airport_calendar(lookups: Lookups) -> DataFrame:
    """Return one row per airport and holiday in its country."""
    holidays = broadcast_if_small(lookups.holidays)
    return lookups.airports.join(holidays, "country_code").select(
        "iata_code", "holiday_date", "holiday_name"
    )


def with_countries(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_country`` and ``destination_country``."""
    countries = broadcast_if_small(airports.select("iata_code", "country_code"))
    for endpoint in ROUTE:
        endpoint_lookup = countries.toDF("_code", f"{endpoint}_country")
        df = df.join(endpoint_lookup, F.col(endpoint) == F.col("_code"), "left").drop(
            "_code"
        )
    return df


def with_calendar_value(
    df: DataFrame, airports: DataFrame, calendar: DataFrame, value_col: str
) -> DataFrame:
    """Add the calendar's value for the departure date as ``origin_<value_col>`` and ``destination_<value_col>``.

    Joining via the country keeps both lookups small and avoids building an airport-by-holiday table.
    """
    calendar_lookup = broadcast_if_small(calendar.select(*COUNTRY_DATE, value_col))
    df = with_countries(df, airports)
    for endpoint in ROUTE:
        join_condition = [
            F.col(f"{endpoint}_country") == F.col("_country"),
            F.col("departure_date") == F.col("_date"),
        ]
        endpoint_lookup = calendar_lookup.toDF(
            "_country", "_date", f"{endpoint}_{value_col}"
        )
        df = df.join(endpoint_lookup, join_condition, "left").drop(
            "_country", "_date", f"{endpoint}_country"
        )
    return df


def enrich_holidays(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the six holiday columns. The flags are never null and the row count does not change."""
    holiday_name = F.coalesce(*HOLIDAY_NAME_COLUMNS)
    return with_calendar_value(df, *lookups.covering(df), "holiday_name").select(
        *df.columns,
        *(
            F.isnotnull(f"{endpoint}_holiday_name").alias(f"is_{endpoint}_holiday")
            for endpoint in ROUTE
        ),
        *HOLIDAY_NAME_COLUMNS,
        holiday_name.isNotNull().cast("int").alias("is_holiday_route"),
        holiday_name.alias("holiday_name"),
    )


def with_holiday_flag(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``holiday_flag``: 1 if the departure date is a holiday at the origin or destination, else 0."""
    return enrich_holidays(df, lookups).select(
        *df.columns, F.col("is_holiday_route").alias("holiday_flag")
    )


def holiday_rows(enriched: DataFrame) -> DataFrame:
    """Return the enriched rows that depart on a holiday at the origin or destination."""
    return enriched.filter(F.col("is_holiday_route") == 1)


def route_holidays(quotes: DataFrame, lookups: Lookups, year: int) -> DataFrame:
    """Return the origin and destination holidays in ``year`` for each route in ``quotes``."""
    in_year = F.col("holiday_date").between(
        datetime.date(year, 1, 1), datetime.date(year, 12, 31)
    )
    routes = with_countries(
        quotes.filter(all_not_null(*ROUTE)).select(*ROUTE).distinct(), lookups.airports
    )
    endpoints = F.array(
        *(
            F.struct(
                F.lit(endpoint).alias("end"),
                F.col(f"{endpoint}_country").alias("country_code"),
            )
            for endpoint in ROUTE
        )
    )
    name_aggs = (
        F.max(F.when(F.col("end") == endpoint, F.col("holiday_name"))).alias(
            f"{endpoint}_holiday_name"
        )
        for endpoint in ROUTE
    )
    return (
        routes.select(*ROUTE, F.inline(endpoints))
        .join(broadcast_if_small(lookups.holidays.filter(in_year)), "country_code")
        .groupBy(*ROUTE, "holiday_date")
        .agg(*name_aggs)
        .withColumn("holiday_name", F.coalesce(*HOLIDAY_NAME_COLUMNS))
    )


def with_holiday_offset(
    df: DataFrame, lookups: Lookups, max_offset_days: int = 7
) -> DataFrame:
    """Add ``offset_days`` from the nearest origin or destination holiday, or null beyond ``max_offset_days``.

    The offset is negative before a holiday, and ties resolve to the later holiday.
    The calendar, rather than the input, is exploded over the offsets, so the lookup stays an equi-join.
    """
    offset = F.col("offset")
    nearest_holidays = (
        lookups.holidays.withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-max_offset_days), F.lit(max_offset_days))),
        )
        .groupBy(
            "country_code", F.date_add("holiday_date", offset).alias("holiday_date")
        )
        .agg(F.min(F.struct(F.abs(offset).alias("distance"), offset)).alias("nearest"))
    )
    joined = with_calendar_value(df, lookups.airports, nearest_holidays, "nearest")
    return joined.select(
        *df.columns,
        F.least("origin_nearest", "destination_nearest")["offset"].alias("offset_days"),
    )


def _is_weekend(date: Column) -> Column:
    return F.weekday(date) >= 5


def _holiday_struct(date: Column, name: Column, is_substitute: bool) -> Column:
    return F.struct(
        date.alias("holiday_date"),
        name.alias("holiday_name"),
        F.lit(is_substitute).alias("is_substitute"),
    )


def _add_substitute_holiday(calendar: Column, day: Column) -> Column:
    """Append a substitute on the first non-holiday weekday after ``day``.

    The search range has more weekdays than the calendar has entries, so one is always available.
    """
    candidate_dates = F.sequence(
        day["holiday_date"], F.date_add(day["holiday_date"], 2 * F.size(calendar) + 2)
    )
    business_days = F.filter(
        F.array_except(candidate_dates, calendar["holiday_date"]),
        lambda date: ~_is_weekend(date),
    )
    return F.array_append(
        calendar,
        _holiday_struct(
            business_days[0],
            F.concat(day["holiday_name"], F.lit(f" {OBSERVED_SUFFIX}")),
            True,
        ),
    )


def _safe_date_add(date: Column, days: Column) -> Column:
    """Add ``days`` to ``date``, returning null if the result is outside the years 1 to 9999."""
    in_range = days.between(
        F.datediff(F.lit("0001-01-01"), date), F.datediff(F.lit("9999-12-31"), date)
    )
    return F.when(in_range, F.date_add(date, days))
