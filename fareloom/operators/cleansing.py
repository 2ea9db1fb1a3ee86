"""Data cleansing for quotes, observations and manually entered requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import (
    all_not_null,
    first_matching_reason,
    is_valid_fare_class,
)
from fareloom.functions.dates import month_start, parse_date
from fareloom.functions.money import rounded_mean
from fareloom.functions.routes import clean_airport_code, clean_fare_class
from fareloom.operators.joins import broadcast_if_small, join_by_key
from fareloom.operators.ordered import first_per_key, last_per_key
from fareloom.schema import (
    FARES,
    MONEY,
    QUOTE_FIELDS,
    ROUTE,
    ROUTE_CLASS,
    ROUTE_DATE,
    TICKET,
    TRIP,
    normalize_column_name,
)

QUOTE_DEFAULTS = {"currency_code": "EUR", "one_way": True}
RECENCY_ORDER = ("fetched_at", "quote_id")


def conform_quotes(quotes: DataFrame) -> DataFrame:
    """Conform a table with different column names or types, such as an external export, to the nine quote fields.

    Column matching ignores case and underscores, and a fare column may be named after its class.
    Dates may be strings and fares any numeric type. Values that cannot be cast become null.
    """
    source_columns = {normalize_column_name(name): name for name in quotes.columns}
    if missing_fields := [
        field
        for field in QUOTE_FIELDS
        if normalize_column_name(field) not in source_columns
    ]:
        raise ValueError(f"the quotes have no column for {missing_fields}")
    renamed = quotes.select(
        *(
            F.col(source_columns[normalize_column_name(field)]).alias(field)
            for field in QUOTE_FIELDS
        )
    )
    return renamed.withColumns(
        {
            "departure_date": parse_date(F.col("departure_date").cast("string")),
            "one_way": F.col("one_way").try_cast("boolean"),
            **{fare: F.col(fare).try_cast(MONEY) for fare in FARES},
        }
    )


def select_cheapest_offers(
    observations: DataFrame, key: Sequence[str] = TRIP
) -> DataFrame:
    """Return the row with the lowest non-null price per key, breaking ties by earliest booking date, then lowest id."""
    offers = observations.filter(all_not_null("price")).select(
        *key,
        "observation_id",
        "booking_date",
        "price",
        F.isnull("booking_date").alias("undated"),
    )
    order_by = ["price", "undated", "booking_date", "observation_id"]
    return first_per_key(
        offers, key, order_by, (F.count("*") - 1).alias("rows_removed")
    ).drop("undated")


def get_latest_quotes(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the most recently fetched quote per route and date, breaking ties by highest id."""
    return last_per_key(quotes, ROUTE_DATE, RECENCY_ORDER, *aggregates)


def drop_missing_fares(
    quotes: DataFrame, fares: Sequence[str] = FARES, how: str = "any"
) -> DataFrame:
    """Drop quotes where ``any`` or ``all`` of the fares are null, depending on ``how``."""
    keep_conditions = {
        "any": all_not_null(*fares),
        "all": F.coalesce(*fares).isNotNull(),
    }
    return quotes.filter(keep_conditions[how])


def repair_quotes(
    quotes: DataFrame, defaults: Mapping[str, object] = QUOTE_DEFAULTS
) -> DataFrame:
    """Return the latest complete quote per route and date, filling nulls from ``defaults``.

    Every route in the result passes ``validate_routes``.
    """
    complete_quotes = drop_missing_fares(quotes.filter(all_not_null(*ROUTE_DATE)))
    return (
        get_latest_quotes(complete_quotes)
        .fillna(dict(defaults))
        .select("quote_id", *QUOTE_FIELDS)
    )


def impute_fares(quotes: DataFrame) -> DataFrame:
    """Impute null fares with the class's mean for the route and month, falling back to its route, then global mean."""
    deduplicated = (
        quotes.select("quote_id", *ROUTE_DATE, *FARES)
        .distinct()
        .withColumn("month_start", month_start())
    )
    monthly_totals = deduplicated.groupBy(*ROUTE, "month_start").agg(
        *(F.sum(fare).alias(f"sum_{fare}") for fare in FARES),
        *(F.count(fare).alias(f"count_{fare}") for fare in FARES),
    )
    route_window = Window.partitionBy(*ROUTE)
    global_means = monthly_totals.agg(
        F.struct(
            *(
                rounded_mean(F.sum(f"sum_{fare}"), F.sum(f"count_{fare}")).alias(fare)
                for fare in FARES
            )
        )
    )

    def get_fill_value(fare: str) -> Column:
        total = F.col(f"sum_{fare}")
        count = F.col(f"count_{fare}")
        month_mean = F.when(all_not_null("month_start"), rounded_mean(total, count))
        route_mean = rounded_mean(
            F.sum(total).over(route_window), F.sum(count).over(route_window)
        )
        return F.coalesce(month_mean, route_mean, f"everywhere.{fare}").alias(
            f"mean_{fare}"
        )

    means = monthly_totals.withColumn("everywhere", global_means.scalar()).select(
        *ROUTE, "month_start", *map(get_fill_value, FARES)
    )
    imputed_flags = [
        (F.isnull(fare) & F.isnotnull(f"mean_{fare}")).cast("int") for fare in FARES
    ]
    return join_by_key(deduplicated, means, [*ROUTE, "month_start"]).select(
        "quote_id",
        *ROUTE_DATE,
        *(F.coalesce(fare, f"mean_{fare}").alias(fare) for fare in FARES),
        sum(imputed_flags).alias("filled_fares"),
    )


def ticket_validation_checks() -> dict[str, Column]:
    """Map each rejection reason to its failure condition, in priority order. No check depends on the price history."""
    return {
        "missing_field": ~all_not_null(*TICKET),
        "bad_price": F.col("price") <= 0,
        "booked_after_departure": F.col("booking_date") > F.col("departure_date"),
        "unknown_class": ~is_valid_fare_class().eqNullSafe(True),
    }


def deduplicate_tickets(requests: DataFrame) -> DataFrame:
    """Select the request id and ticket fields, and drop duplicate rows."""
    return requests.select("request_id", *TICKET).distinct()


def standardize_requests(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Deduplicate requests, normalize airport codes and fare class, and add a ``reason`` if one cannot be scored."""
    cleaned = (
        deduplicate_tickets(requests)
        .withColumns(
            {endpoint: clean_airport_code(F.col(endpoint)) for endpoint in ROUTE}
        )
        .withColumns(
            {
                "incomplete": ~all_not_null(*TICKET),
                "fare_class": clean_fare_class(F.col("fare_class")),
            }
        )
    )
    airport_codes = broadcast_if_small(airports.select("iata_code"))
    for endpoint in ROUTE:
        cleaned = cleaned.join(
            airport_codes.toDF(f"listed_{endpoint}"),
            F.col(endpoint) == F.col(f"listed_{endpoint}"),
            "left",
        )
    checks = ticket_validation_checks() | {
        "missing_field": F.col("incomplete"),
        "unknown_airport": ~all_not_null("listed_origin", "listed_destination"),
    }
    return cleaned.select(
        "request_id",
        *ROUTE_CLASS,
        "booking_date",
        "departure_date",
        "price",
        first_matching_reason(checks).alias("reason"),
    )
