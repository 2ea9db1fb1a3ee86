"""Date parsing and calendar arithmetic."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schema import HORIZONS

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SUNDAY = 1
LAST_WEEK = -1


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; return null for any other string."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def date_parts(col_name: str = "departure_date") -> dict[str, Column]:
    """Return the day of week (Sunday is 1), month and year of a date column, keyed by output column name."""
    return {
        "day_of_week": F.dayofweek(col_name),
        "dep_month": F.month(col_name),
        "dep_year": F.year(col_name),
    }


def month_start() -> Column:
    """Return the first day of the departure month."""
    return F.trunc("departure_date", "month")


def lead_days() -> Column:
    """Return the number of days from booking to departure; negative if booked after departure."""
    return F.datediff("departure_date", "booking_date")


def nearest_horizon(days: Column, horizons: Sequence[int] = HORIZONS) -> Column:
    """Return the horizon closest to ``days``, choosing the smaller one on a tie."""
    sorted_horizons = sorted(horizons)
    candidates = (
        F.when(days * 2 <= lower + upper, lower)
        for lower, upper in pairwise(sorted_horizons)
    )
    return F.coalesce(*candidates, F.when(days.isNotNull(), sorted_horizons[-1]))


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts; return null if the date is invalid."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def nth_weekday_of_month(
    year: Column, month: Column, day_of_week: Column, week_no: Column
) -> Column:
    """Return occurrence ``week_no`` (1 to 5, or -1 for the last) of a weekday in a month; null if there is none."""
    first_day = try_make_date(year, month, F.lit(1))
    last_day = F.last_day(first_day)
    day = F.pmod(day_of_week - F.dayofweek(first_day), F.lit(7)) + (week_no - 1) * 7 + 1
    last_occurrence = F.date_sub(
        last_day, F.pmod(F.dayofweek(last_day) - day_of_week, F.lit(7))
    )
    date = F.when(week_no.between(1, 5), try_make_date(year, month, day)).when(
        week_no == LAST_WEEK, last_occurrence
    )
    return F.when(day_of_week.between(1, 7), date)


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon (Lichtenberg's formula, 1997)."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    moon_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    full_moon_offset = (19 * metonic_year + moon_shift) % 30
    correction = F.floor((full_moon_offset + F.floor(metonic_year / 11)) / 29)
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)),
        (full_moon_offset - correction).cast("int"),
    )
    return F.next_day(full_moon, "Sunday")
