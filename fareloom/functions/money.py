"""Exact arithmetic on prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schema import FARE_COLUMNS, MONEY

PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string, rounding half up to cents; return null on invalid input or overflow."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def price_to_cents(price: Column) -> Column:
    """Convert a price to integer cents.

    A double is exact at twelve digits of precision, and much faster than decimal multiplication.
    """
    return F.rint(price.cast("double") * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / 100).cast(MONEY)


def mean_from_sum(total: Column, count: Column) -> Column:
    """Compute the unrounded mean from an exact sum; return null if the count is zero.

    Spark's ``avg`` keeps only six decimal places, and a sum of doubles depends on row order.
    Dividing the exact sum makes the result bit-for-bit reproducible.
    """
    return _decimal_divide(total, count).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """Compute the mean from an exact sum, rounded half up to cents; return null if the count is zero."""
    return _decimal_divide(total, count).cast(MONEY)


def mean_cents(price: Column) -> Column:
    """Aggregate function: return the unrounded mean in cents.

    Summing integer cents as doubles is exact and order-independent up to 2^53.
    """
    return F.avg(price_to_cents(price))


def relative_change(price: Column, avg_cents: Column) -> Column:
    """Return the relative difference from a mean in cents: exactly 0 at the mean, and null if the mean is 0."""
    return F.try_divide(price_to_cents(price) - avg_cents, avg_cents)


def mean_price(col_name: str = "price") -> Column:
    """Aggregate function: return the unrounded mean of a money column."""
    return mean_from_sum(F.sum(col_name), F.count(col_name))


def lower_median(col_name: str) -> Column:
    """Aggregate function: return the exact median as a double, using the lower middle value for an even count.

    Buffers each group in memory.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY double({col_name}))")


def fare_for_class(fare_class: Column) -> Column:
    """Select the fare for ``fare_class`` from a wide-format quote; return null for an unknown class."""
    return F.coalesce(
        *(
            F.when(fare_class == name, F.col(fare_col))
            for name, fare_col in FARE_COLUMNS.items()
        )
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to a range. Preserves nulls, which ``least`` and ``greatest`` would skip."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def deal_verdict(price: Column, optimal_price: Column) -> Column:
    """Label a price a good deal only if it is strictly below the optimal price; return null if either is null."""
    return F.when(price < optimal_price, "Good Deal").when(
        price >= optimal_price, "Not a Good Deal"
    )


def _decimal_divide(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count`` to sixteen decimal places.

    The cast is needed because each ``sum`` increases precision, and a wider dividend would reduce the result's scale.
    """
    return F.try_divide(total.cast("decimal(24,2)"), count)
