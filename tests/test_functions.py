import calendar

from dateutil.easter import easter
from pyspark.sql import functions as F

from fareloom.functions import dates, money, routes
from fareloom.schema import HORIZONS
from tests.support import collect_sorted_rows


def apply_to_values(spark, column_fn, values: list) -> dict:
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return dict(
        collect_sorted_rows(
            df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_parse_amount_accepts_only_plain_decimals_and_rounds_half_up(spark):
    expected = {
        "55.1": "55.10",
        "1.005": "1.01",
        "1.00499": "1.00",
        "-2": "-2.00",
        "9999999999.994": "9999999999.99",
    }
    expected |= dict.fromkeys(
        ["9999999999.995", "n/a", "", "83,52", "1e2", " 5", "5\n", "NaN", "٣", None]
    )
    assert apply_to_values(spark, money.parse_amount, list(expected)) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    expected = {"2024-02-29": "2024-02-29"}
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-3",
            "2024-02",
            "03/02/2024",
            "2024-02-03 10:00",
            "0000-01-01",
            None,
        ]
    )
    assert apply_to_values(spark, dates.parse_date, list(expected)) == expected


def test_easter_sunday_matches_dateutil(spark):
    years_df = spark.range(1583, 4100).select(F.col("id").cast("int").alias("year"))
    actual = years_df.select("year", dates.easter_sunday(F.col("year"))).collect()
    assert all(date == easter(year) for year, date in actual)


def test_nth_weekday_of_month_matches_stdlib_calendar(spark):
    thursdays = [
        week[calendar.THURSDAY]
        for week in calendar.monthcalendar(2024, 2)
        if week[calendar.THURSDAY]
    ]
    expected = {
        week_no: f"2024-02-{day:02d}" for week_no, day in enumerate(thursdays, 1)
    }
    expected |= {-1: "2024-02-29", 0: None, 6: None, -2: None, 2**31 - 1: None}
    actual = apply_to_values(
        spark,
        lambda week_no: dates.nth_weekday_of_month(
            F.lit(2024), F.lit(2), F.lit(5), week_no
        ),
        list(expected),
    )
    assert actual == expected


def test_nearest_horizon_prefers_the_smaller_on_a_tie(spark):
    expected = {
        days: min(HORIZONS, key=lambda horizon: (abs(horizon - days), horizon))
        for days in range(-5, 120)
    }
    assert apply_to_values(
        spark, dates.nearest_horizon, [*expected, None]
    ) == expected | {None: None}


def test_clip_preserves_nulls(spark):
    assert apply_to_values(
        spark, lambda change: money.clip(change, -0.5, 0.5), [-0.9, 0.2, 0.55, None]
    ) == {
        -0.9: -0.5,
        0.2: 0.2,
        0.55: 0.5,
        None: None,
    }


def test_good_deal_requires_strictly_lower_price(spark):
    actual = apply_to_values(
        spark, lambda price: money.deal_verdict(price, F.lit(95.0)), [94.99, 95.0, None]
    )
    assert actual == {94.99: "Good Deal", 95.0: "Not a Good Deal", None: None}


def test_clean_fare_class_normalizes_only_spaces_and_ascii_case(spark):
    expected = {
        " premium  ECONOMY": "PremiumEconomy",
        "First ": "First",
        "Économie": None,
        "Busineß": None,
        "": None,
    }
    assert apply_to_values(spark, routes.clean_fare_class, list(expected)) == expected
