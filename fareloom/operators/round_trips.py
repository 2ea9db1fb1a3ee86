"""Build round trips from pairs of one-way fares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import month_start
from fareloom.operators.cleansing import RECENCY_ORDER
from fareloom.operators.ordered import last_per_key
from fareloom.operators.responses import unpivot_fares
from fareloom.schema import FARES, ROUTE, ROUTE_DATE

QUOTE_KEY = (*ROUTE_DATE, "currency_code")


def find_cheapest_round_trips(quotes: DataFrame, max_stay_days: int = 28) -> DataFrame:
    """Match each latest one-way fare to its cheapest return 1 to ``max_stay_days`` days later.

    Fares without a return are dropped. ``is_cheapest`` flags the cheapest round trip per route, currency,
    class and month, breaking ties by earliest date. To avoid a self-join, a sliding window runs over both
    directions in one partition, which has at most two rows per day however often the route was polled.
    """
    valid_quotes = quotes.filter(
        F.col("one_way")
        & (F.col("origin") != F.col("destination"))
        & all_not_null(*QUOTE_KEY)
    )
    latest_quotes = last_per_key(
        valid_quotes.select(*QUOTE_KEY, *RECENCY_ORDER, *FARES),
        QUOTE_KEY,
        RECENCY_ORDER,
    )
    legs = unpivot_fares(latest_quotes, QUOTE_KEY).filter(F.col("price") > 0)
    legs = legs.withColumns(
        {
            "airports": F.sort_array(F.array(*ROUTE)),
            "day": F.unix_date("departure_date"),
        }
    )

    market_key = ["airports", "currency_code", "fare_class"]
    return_window = (
        Window.partitionBy(*market_key).orderBy("day").rangeBetween(1, max_stay_days)
    )
    is_forward = F.col("origin") < F.col("destination")

    def aggregate_returns(agg_func) -> Column:
        offer = F.struct("price", "departure_date")
        reverse, forward = (
            agg_func(F.when(direction, offer)).over(return_window)
            for direction in (~is_forward, is_forward)
        )
        return F.when(is_forward, reverse).otherwise(forward)

    round_trips = legs.withColumns(
        {"options": aggregate_returns(F.count), "best": aggregate_returns(F.min)}
    ).filter("options > 0")
    total_fare = F.col("price") + F.col("best.price")
    rank_window = Window.partitionBy(*market_key, "origin", month_start()).orderBy(
        total_fare, "departure_date"
    )
    return round_trips.select(
        *QUOTE_KEY,
        "fare_class",
        F.col("price").alias("outbound_fare"),
        F.col("options").cast("int").alias("return_options"),
        F.col("best.departure_date").alias("return_date"),
        F.col("best.price").alias("return_fare"),
        total_fare.alias("total_fare"),
        (F.row_number().over(rank_window) == 1).alias("is_cheapest"),
    )
