"""Airport and holiday lookup tables, with built-in data for five European hubs."""

import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.literals import create_literal_table

AIRPORTS_SCHEMA = "iata_code string, airport_name string, country_code string"
HOLIDAY_DATES_SCHEMA = "country_code string, holiday_date date, holiday_name string"
HOLIDAY_RULES_SCHEMA = """rule_id bigint, country_code string, holiday_name string, rule_kind string,
    rule_month int, rule_day int, day_of_week int, week_no int, easter_offset int, sunday_shift int,
    first_year int, last_year int"""

# IATA code, display name and country of the built-in airports.
BUILTIN_AIRPORTS = (
    ("LHR", "London Heathrow Airport - London", "GB"),
    ("CDG", "Charles de Gaulle Airport - Paris", "FR"),
    ("AMS", "Amsterdam Airport Schiphol - Amsterdam", "NL"),
    ("BCN", "Barcelona–El Prat Airport - Barcelona", "ES"),
    ("FCO", "Rome Fiumicino Airport - Rome", "IT"),
)


class Lookups(NamedTuple):
    """Lookup tables for airports (one row per code) and holidays (one row per country and date)."""

    airports: DataFrame
    holidays: DataFrame

    def covering(self, df: DataFrame) -> "Lookups":
        """Return lookups for the departures in ``df``. An explicitly supplied calendar is used as is."""
        return self


def _fixed_date_rule(month: int, day: int, sunday_shift: int | None = None) -> dict:
    return {
        "rule_kind": "fixed",
        "rule_month": month,
        "rule_day": day,
        "sunday_shift": sunday_shift,
    }


def _easter_rule(offset: int) -> dict:
    return {"rule_kind": "easter", "easter_offset": offset}


def _monday_rule(month: int, week_no: int) -> dict:
    return {
        "rule_kind": "weekday",
        "rule_month": month,
        "day_of_week": 2,
        "week_no": week_no,
    }


# Nationwide holidays of the built-in airports' countries (England for GB).
BUILTIN_HOLIDAYS = (
    ("New Year's Day", "GB FR NL ES IT", _fixed_date_rule(1, 1)),
    ("Epiphany", "ES IT", _fixed_date_rule(1, 6)),
    ("Good Friday", "GB NL ES", _easter_rule(-2)),
    ("Easter Sunday", "NL IT", _easter_rule(0)),
    ("Easter Monday", "GB FR NL IT", _easter_rule(1)),
    ("Liberation Day", "IT", _fixed_date_rule(4, 25)),
    ("King's Day", "NL", _fixed_date_rule(4, 27, sunday_shift=-1)),
    ("Labour Day", "FR ES IT", _fixed_date_rule(5, 1)),
    ("May Day", "GB", _monday_rule(5, 1)),
    ("Liberation Day", "NL", _fixed_date_rule(5, 5)),
    ("Victory Day", "FR", _fixed_date_rule(5, 8)),
    ("Ascension Day", "FR NL", _easter_rule(39)),
    ("Whit Sunday", "NL", _easter_rule(49)),
    ("Whit Monday", "FR NL", _easter_rule(50)),
    ("Spring Bank Holiday", "GB", _monday_rule(5, -1)),
    ("Republic Day", "IT", _fixed_date_rule(6, 2)),
    ("National Day", "FR", _fixed_date_rule(7, 14)),
    ("Assumption", "FR ES IT", _fixed_date_rule(8, 15)),
    ("Summer Bank Holiday", "GB", _monday_rule(8, -1)),
    ("National Day", "ES", _fixed_date_rule(10, 12)),
    ("All Saints' Day", "FR ES IT", _fixed_date_rule(11, 1)),
    ("Armistice Day", "FR", _fixed_date_rule(11, 11)),
    ("Constitution Day", "ES", _fixed_date_rule(12, 6)),
    ("Immaculate Conception", "ES IT", _fixed_date_rule(12, 8)),
    ("Christmas Day", "GB FR NL ES IT", _fixed_date_rule(12, 25)),
    ("Boxing Day", "GB", _fixed_date_rule(12, 26)),
    ("Second Day of Christmas", "NL", _fixed_date_rule(12, 26)),
    ("Saint Stephen's Day", "IT", _fixed_date_rule(12, 26)),
)

# Years in which an English bank holiday was rescheduled, followed by the rescheduled and one-off dates since 2000.
RESCHEDULED_HOLIDAY_YEARS = {
    "May Day": (2020,),
    "Spring Bank Holiday": (2002, 2012, 2022),
}
BUILTIN_ONE_OFF_HOLIDAYS = (
    ("GB", "2002-06-03", "Golden Jubilee"),
    ("GB", "2002-06-04", "Spring Bank Holiday"),
    ("GB", "2011-04-29", "Royal Wedding"),
    ("GB", "2012-06-04", "Spring Bank Holiday"),
    ("GB", "2012-06-05", "Diamond Jubilee"),
    ("GB", "2020-05-08", "May Day"),
    ("GB", "2022-06-02", "Spring Bank Holiday"),
    ("GB", "2022-06-03", "Platinum Jubilee"),
    ("GB", "2022-09-19", "State Funeral"),
    ("GB", "2023-05-08", "Coronation"),
)
# Built-in countries that observe a nationwide substitute day when a holiday falls on a weekend.
SUBSTITUTE_HOLIDAY_COUNTRIES = ("GB",)


def load_builtin_airports(spark: SparkSession) -> DataFrame:
    columns = ("iata_code", "airport_name", "country_code")
    return create_literal_table(
        spark,
        AIRPORTS_SCHEMA,
        (dict(zip(columns, airport)) for airport in BUILTIN_AIRPORTS),
    )


def load_builtin_one_off_holidays(spark: SparkSession) -> DataFrame:
    rows = (
        {
            "country_code": country,
            "holiday_date": datetime.date.fromisoformat(date),
            "holiday_name": name,
        }
        for country, date, name in BUILTIN_ONE_OFF_HOLIDAYS
    )
    return create_literal_table(spark, HOLIDAY_DATES_SCHEMA, rows)


def load_builtin_holiday_rules(spark: SparkSession) -> DataFrame:
    def get_effective_year_ranges(name: str) -> list[dict]:
        bounds = pairwise([None, *RESCHEDULED_HOLIDAY_YEARS.get(name, ()), None])
        return [
            {"first_year": lower and lower + 1, "last_year": upper and upper - 1}
            for lower, upper in bounds
        ]

    rules = [
        {"country_code": country, "holiday_name": name, **rule, **year_range}
        for name, countries, rule in BUILTIN_HOLIDAYS
        for country in countries.split()
        for year_range in get_effective_year_ranges(name)
    ]
    rules_with_ids = [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules, 1)
    ]
    return create_literal_table(spark, HOLIDAY_RULES_SCHEMA, rules_with_ids)
