"""Parse raw response text into nested quotes and flatten them into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions import json_values as json
from fareloom.functions.conditions import first_matching_reason
from fareloom.functions.dates import parse_date
from fareloom.functions.hashing import deterministic_randint
from fareloom.functions.money import from_cents, parse_amount
from fareloom.schema import FARE_COLUMNS, FARES

# Fields extracted from a response's data array. Leaf fields stay variants until they are type-checked,
# so a mistyped field becomes null without affecting the rest of the quote.
DATA_SCHEMA = """array<struct<
    currencyCode: variant, departureDate: variant, oneWay: variant,
    origin: struct<iataCode: variant>, destination: struct<iataCode: variant>,
    priceMetrics: array<struct<amount: variant>>>>"""

# Minimum and maximum synthetic price per fare class, used for repricing.
PRICE_BANDS = {
    "economy": (40, 100),
    "premium_economy": (150, 180),
    "business": (200, 350),
    "first_class": (380, 500),
}


def with_parsed_document(lines: DataFrame) -> DataFrame:
    """Add ``document``: the parsed ``payload`` if it is exactly one JSON object, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    parsed as the first element of an array that must end with the payload's hash as a sentinel.

    Duplicate keys are valid JSON, and the last value is used. Spark only supports this through
    a session config, so it is enabled here regardless of how the session was created.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parts = F.col("_parts")
    is_single_object = (
        F.col("payload").rlike(r"\A\s*\{")
        & (F.array_size(parts) == 2)
        & (F.get(parts, 1).try_cast("bigint") == sentinel)
    )
    parsed = _with_column_evaluated_once(
        lines, "_parts", json.as_array(F.try_parse_json(wrapped_payload))
    )
    return _with_column_evaluated_once(
        parsed, "document", F.when(is_single_object, F.get(parts, 0))
    ).drop("_parts")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding ``is_response``, ``quote_list`` and a rejection ``reason`` if the list is null.

    ``is_response`` is true if the line is a single well-formed JSON object. The reasons are 'damaged_record',
    'blank', 'corrupt', 'service_error' and 'no_data'; an empty data array is a valid response.
    """
    is_damaged = F.col("damaged") if "damaged" in lines.columns else F.lit(False)
    document = F.when(~is_damaged, F.col("document"))
    data = F.try_variant_get(document, "$.data", DATA_SCHEMA)
    parsed = _with_column_evaluated_once(
        with_parsed_document(lines), "quote_list", F.transform(data, _cast_quote)
    )
    reason = first_matching_reason(
        {
            "damaged_record": is_damaged,
            "blank": F.col("payload").rlike(r"(?U)\A\s*\z"),
            "corrupt": document.isNull(),
            "service_error": ~json.is_missing(json.get_field(document, "errors")),
            "no_data": F.lit(True),
        }
    )
    status_columns = {
        "is_response": document.isNotNull(),
        "reason": F.when(F.col("quote_list").isNull(), reason),
    }
    return parsed.withColumns(status_columns).drop("document")


def quote_count() -> Column:
    """Return the number of elements in ``quote_list``, including nulls, or 0 for a null array."""
    return F.coalesce(F.array_size("quote_list"), F.lit(0))


def amount_count() -> Column:
    """Return the number of non-null amounts across all quotes in ``quote_list``."""
    amounts = F.transform(
        "quote_list", lambda quote: F.array_compact(quote["pricemetrics"]["amount"])
    )
    return F.coalesce(F.array_size(F.flatten(F.array_compact(amounts))), F.lit(0))


def describe_histories(history: DataFrame) -> DataFrame:
    """Count the responses, quotes, empty responses and months in each route's cumulative history."""
    return history.groupBy("route_label").agg(
        F.count("*").alias("responses"),
        F.sum(quote_count()).alias("quotes"),
        F.count_if(quote_count() == 0).alias("empty_responses"),
        F.count_distinct("folder_year", "folder_month")
        .cast("int")
        .alias("month_count"),
    )


def flatten_quotes(
    responses: DataFrame,
    keep_columns: Sequence[str],
    fare_columns: Sequence[str] = FARES,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``quote_list`` into one typed row per quote, with ``keep_columns`` and ``quote_no``.

    Amounts have no fare class label, so they map to ``fare_columns`` by position. A missing amount
    does not shift the others, and extra amounts are ignored. A response without quotes is dropped
    unless ``keep_empty`` is set, in which case it yields one row with a null ``quote_no``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    quote = F.col("quote")
    amounts = quote["pricemetrics"]["amount"]
    return responses.select(
        *keep_columns, explode("quote_list").alias("position", "quote")
    ).select(
        *keep_columns,
        (F.col("position") + 1).alias("quote_no"),
        quote["origin"]["iatacode"].alias("origin"),
        quote["destination"]["iatacode"].alias("destination"),
        parse_date(quote["departuredate"]).alias("departure_date"),
        quote["currencycode"].alias("currency_code"),
        quote["oneway"].alias("one_way"),
        *(
            parse_amount(F.get(amounts, position)).alias(fare)
            for position, fare in enumerate(fare_columns)
        ),
    )


def reprice_fares(
    quotes: DataFrame,
    key: Sequence[str],
    seed: int,
    bands: Mapping[str, tuple[float, float]] = PRICE_BANDS,
) -> DataFrame:
    """Replace each fare with a whole-cent price sampled uniformly from its band, bounds inclusive.

    This masks real prices for demos. Each price depends only on the seed, key and fare class,
    so results are deterministic across task retries and reruns.
    """

    def sample_price(fare: str, min_price: float, max_price: float) -> Column:
        min_cents = round(min_price * 100)
        max_cents = round(max_price * 100)
        return from_cents(
            min_cents
            + deterministic_randint(
                seed, *key, F.lit(fare), outcomes=max_cents - min_cents + 1
            )
        )

    return quotes.withColumns(
        {fare: sample_price(fare, *band) for fare, band in bands.items()}
    )


def unpivot_fares(quotes: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot each quote into four rows of ``fare_class`` and ``price``, including null prices."""
    value_columns = [F.col(fare).alias(name) for name, fare in FARE_COLUMNS.items()]
    return quotes.unpivot(list(keep_columns), value_columns, "fare_class", "price")


def _cast_quote(quote: Column) -> Column:
    def cast_airport(airport: Column) -> Column:
        return F.when(
            airport.isNotNull(),
            F.struct(json.as_string(airport["iataCode"]).alias("iatacode")),
        )

    def cast_price_metric(metric: Column) -> Column:
        return F.struct(json.as_amount_text(metric["amount"]).alias("amount"))

    typed_quote = F.struct(
        json.as_string(quote["currencyCode"]).alias("currencycode"),
        json.as_string(quote["departureDate"]).alias("departuredate"),
        json.as_boolean(quote["oneWay"]).alias("oneway"),
        cast_airport(quote["origin"]).alias("origin"),
        cast_airport(quote["destination"]).alias("destination"),
        F.transform(quote["priceMetrics"], cast_price_metric).alias("pricemetrics"),
    )
    return F.when(quote.isNotNull(), typed_quote)


def _with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column via a single-element explode, so an expensive expression is not inlined into later filters."""
    return df.withColumn(name, F.explode(F.array(expression)))
