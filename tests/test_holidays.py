import datetime

import pytest
from fareloom.jobs.restatement import get_corrected_rows, restate_holidays
from fareloom.operators.holidays import (
    BuiltinLookups,
    build_airport_calendar,
    enrich_holidays,
    holiday_calendar,
)
from fareloom.plans.holidays import CALENDAR_YEARS, restate_enriched_holidays
from fareloom.schema import ROUTE_DATE
from fareloom.sources.lookups import Lookups
from tests.support import Stop, make_table, collect_sorted_rows, stop

# Origin, destination and date, then the expected origin, destination and route holiday flags and the holiday name.
DEPARTURES = [
    ("BCN", "FCO", "2011-04-25", False, True, 1, "Easter Monday; Liberation Day"),
    ("BCN", "FCO", "2024-04-01", False, True, 1, "Easter Monday"),
    ("CDG", "AMS", "2019-07-14", True, False, 1, "National Day"),
    ("CDG", "AMS", "2024-03-12", False, False, 0, None),
    ("CDG", "AMS", "2025-04-26", False, True, 1, "King's Day"),
    ("LHR", "AMS", "2024-12-26", True, True, 1, "Boxing Day"),
    ("LHR", "CDG", None, False, False, 0, None),
    ("LHR", "CDG", "2024-07-14", False, True, 1, "National Day"),
    ("LHR", "CDG", "2024-08-26", True, False, 1, "Summer Bank Holiday"),
    ("ZZZ", "CDG", "2024-12-25", False, True, 1, "Christmas Day"),
    ("lhr", None, "2024-12-25", False, False, 0, None),
]


def test_builtin_calendars_flag_origin_and_destination_holidays(spark, lookups):
    quotes_df = make_table(
        spark, "fare_quotes", [dict(zip(ROUTE_DATE, row)) for row in DEPARTURES]
    )
    holiday_columns = [
        "is_origin_holiday",
        "is_destination_holiday",
        "is_holiday_route",
        "holiday_name",
    ]
    assert (
        collect_sorted_rows(
            enrich_holidays(quotes_df, lookups), *ROUTE_DATE, *holiday_columns
        )
        == DEPARTURES
    )


def test_airport_calendar_uses_country_holidays(lookups):
    heathrow_df = build_airport_calendar(lookups).filter(
        "iata_code = 'LHR' AND year(holiday_date) = 2024"
    )
    expected_days = [
        "01-01",
        "03-29",
        "04-01",
        "05-06",
        "05-27",
        "08-26",
        "12-25",
        "12-26",
    ]
    assert collect_sorted_rows(heathrow_df, "holiday_date") == [
        (f"2024-{day}",) for day in expected_days
    ]


def test_extra_and_rule_based_holidays_on_same_date_merge_into_one_row(spark):
    rules_df = make_table(
        spark,
        "holiday_rules",
        [{"rule_kind": "fixed", "rule_month": 12, "rule_day": 31, "sunday_shift": 1}],
    )
    extra_dates_df = make_table(
        spark,
        "holiday_dates",
        [{"country_code": "GB", "holiday_date": "2024-01-01", "holiday_name": "Eve"}],
    )
    assert collect_sorted_rows(holiday_calendar(rules_df, [2023], extra_dates_df)) == [
        ("GB", "2024-01-01", "Eve; Feast", 2)
    ]


def test_out_of_range_rules_produce_no_holidays(spark):
    max_int = 2**31 - 1
    rules = [
        {"rule_kind": "easter", "easter_offset": max_int},
        {"rule_kind": "fixed", "rule_month": max_int, "rule_day": -max_int},
        {
            "rule_kind": "weekday",
            "rule_month": 1,
            "day_of_week": -max_int,
            "week_no": max_int,
        },
    ]
    assert holiday_calendar(make_table(spark, "holiday_rules", rules), [2024]).isEmpty()


def test_builtin_calendar_covers_substitute_one_off_and_moved_holidays_and_any_year(
    spark,
):
    special_cases = {
        "2021-12-27": "Christmas Day (observed)",
        "2021-12-28": "Boxing Day (observed)",
        "2022-05-30": None,
        "2022-06-02": "Spring Bank Holiday",
        "2023-05-08": "Coronation",
        "2024-07-15": None,
    }
    lookups = BuiltinLookups(spark)
    for expected in (
        special_cases,
        {"1998-12-25": "Christmas Day", "2077-07-14": "National Day"},
    ):
        quotes_df = make_table(
            spark, "fare_quotes", [{"departure_date": date} for date in expected]
        )
        assert (
            dict(
                collect_sorted_rows(
                    enrich_holidays(quotes_df, lookups),
                    "departure_date",
                    "holiday_name",
                )
            )
            == expected
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_restated_holidays_match_brute_force(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    rules_df = dataset.table("holiday_rules")
    rule_calendar_df, fixed_holidays = (
        holiday_calendar(df, CALENDAR_YEARS)
        for df in (rules_df, rules_df.filter("rule_kind = 'fixed'"))
    )
    old_calendar, fixed_holidays, one_off_holidays = (
        {row[:2]: row[2] for row in df.collect()}
        for df in (rule_calendar_df, fixed_holidays, dataset.lookups[1])
    )
    new_calendar = old_calendar | one_off_holidays
    substitute_days = set()
    countries_with_observed_days = {
        country for (country, _), name in new_calendar.items() if "(observed)" in name
    }
    for country, date in sorted(fixed_holidays | one_off_holidays):
        if date.weekday() >= 5 and country not in countries_with_observed_days:
            observed_date = date
            while (
                observed_date.weekday() >= 5 or (country, observed_date) in new_calendar
            ):
                observed_date += datetime.timedelta(1)
            new_calendar[country, observed_date] = (
                f"{new_calendar[country, date]} (observed)"
            )
            substitute_days.add((country, observed_date))

    country_by_airport = dict(
        collect_sorted_rows(dataset.lookups.airports, "iata_code", "country_code")
    )
    expected = set()
    for quote in dataset.quotes.collect():
        lookup_keys = [
            (country_by_airport.get(code), quote.departure_date)
            for code in (quote.origin, quote.destination)
        ]
        old_names, new_names = (
            [calendar.get(key) for key in lookup_keys]
            for calendar in (old_calendar, new_calendar)
        )
        if old_names != new_names:
            holiday_names = (
                *new_names,
                new_names[0] or new_names[1],
                old_names[0] or old_names[1],
            )
            expected.add(
                (
                    *quote[:4],
                    *holiday_names,
                    not substitute_days.isdisjoint(lookup_keys),
                )
            )
    assert (
        sorted(map(tuple, restate_enriched_holidays(spark, dataset.folder).collect()))
        == sorted(expected)
        != []
    )


def test_restatement_is_idempotent_after_failure_or_rerun(
    spark, lake, lookups, monkeypatch
):
    # 14 July 2024 is a Sunday.
    rules_df = make_table(
        spark,
        "holiday_rules",
        [{"rule_kind": "fixed", "rule_month": 7, "rule_day": 14}],
    )
    quotes_df = make_table(
        spark,
        "fare_quotes",
        [{"departure_date": f"2024-07-{day}"} for day in (14, 15, 16)],
    )
    lake.enriched.create(
        enrich_holidays(
            quotes_df, Lookups(lookups.airports, holiday_calendar(rules_df, [2024]))
        )
    )
    calendar_inputs = lookups.airports, rules_df, make_table(spark, "holiday_dates", [])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(lake.enriched, "merge", stop)
        restate_holidays(lake, *calendar_inputs)
    for _ in range(2):
        corrected_df = get_corrected_rows(
            lake, restate_holidays(lake, *calendar_inputs)
        )
        assert collect_sorted_rows(
            corrected_df, "quote_id", "previous_holiday_name", "is_substitute"
        ) == [(2, None, True)]
    assert collect_sorted_rows(
        lake.enriched.read(), "quote_id", "is_holiday_route", "holiday_name"
    ) == [
        (1, 1, "Feast"),
        (2, 1, "Feast (observed)"),
        (3, 0, None),
    ]
