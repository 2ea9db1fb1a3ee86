"""Compare requested tickets with observed prices, without using models.

These operators avoid joining a request to every observation of its route: the history is
aggregated first, and each request then looks up a fixed number of rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null, is_valid_fare_class
from fareloom.functions.dates import lead_days, nearest_horizon
from fareloom.functions.money import deal_verdict, fare_for_class, rounded_mean
from fareloom.operators.cleansing import (
    RECENCY_ORDER,
    deduplicate_tickets,
    get_latest_quotes,
)
from fareloom.operators.history import (
    get_dated_price_history,
    is_dated_observation,
    aggregate_price_totals,
)
from fareloom.operators.joins import join_by_key
from fareloom.operators.ordered import first_per_key, with_min_as_of, with_price_ranks
from fareloom.operators.skew import split_by_group_size
from fareloom.schema import FARES, MONEY, ROUTE, ROUTE_CLASS, ROUTE_DATE, TRIP


def lookup_market_prices(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each ticket with the latest price for its trip as of its booking date."""
    # The minimum of this struct is the cheapest offer on the latest booking date.
    offer = F.struct(
        (-F.unix_date("booking_date")).alias("minus_day"), "price", "observation_id"
    )
    offers = observations.filter(is_dated_observation()).withColumn("offer", offer)
    matched = with_min_as_of(
        deduplicate_tickets(requests),
        offers,
        TRIP,
        "booking_date",
        "offer",
        sparse=True,
    )
    return matched.select(
        "request_id",
        "offer.observation_id",
        F.col("offer.price").alias("market_price"),
        (F.unix_date("booking_date") + F.col("offer.minus_day")).alias("age_days"),
        (F.col("price") < F.col("offer.price")).alias("below_market"),
    )


def with_later_price(tickets: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``later_price``: the trip's lowest price offered after the ticket's booking date, up to departure."""
    offers = observations.filter(
        is_dated_observation() & (lead_days() >= 0)
    ).withColumnRenamed("price", "later_price")
    return with_min_as_of(
        tickets, offers, TRIP, "booking_date", "later_price", after=True
    )


def price_percentiles(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the exact percentile rank of each ticket's price among observed prices for its route and class.

    Tickets are unioned with the observations but excluded from the counts, so a single running count
    ranks them. For large groups, the count runs over a price histogram instead of individual rows.
    """
    key = [*ROUTE_CLASS, "price"]
    tickets = requests.filter(all_not_null("price")).select("request_id", *key)
    observed_prices = observations.filter(
        (F.col("price") > 0) & all_not_null(*key)
    ).select("observation_id", *key)
    groups = split_by_group_size(
        observed_prices.unionByName(tickets, allowMissingColumns=True), ROUTE_CLASS
    )
    is_ticket = all_not_null("request_id")
    observation_count = F.count("observation_id")

    price_window = Window.partitionBy(*groups.key).orderBy("price")
    equal_count = observation_count.over(Window.partitionBy(*groups.key, "price"))
    rank_columns = {
        "key_rows": observation_count.over(
            price_window.rangeBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        "rows_below": observation_count.over(price_window) - equal_count,
        "rows": equal_count,
    }
    small = groups.small.distinct().withColumns(rank_columns).filter(is_ticket)

    large = groups.large.distinct()
    histogram = (
        large.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(observation_count.alias("rows"))
    )
    large = join_by_key(
        large.filter(is_ticket), with_price_ranks(histogram, ROUTE_CLASS), key
    )

    count_aliases = {
        "key_rows": "history_count",
        "rows_below": "cheaper_count",
        "rows": "equal_count",
    }
    ranked = small.unionByName(large).select(
        "request_id",
        *(
            F.coalesce(source, F.lit(0)).alias(name)
            for source, name in count_aliases.items()
        )
    )
    rank = F.col("cheaper_count") + F.col("equal_count") / 2
    return ranked.withColumn(
        "price_percentile", F.try_divide(rank, F.col("history_count"))
    )


def historical_verdicts(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Classify each ticket against the mean price of its route and class at the nearest horizon with history."""
    horizon_totals = aggregate_price_totals(
        get_dated_price_history(observations),
        *ROUTE_CLASS,
        nearest_horizon(lead_days()).alias("horizon")
    )
    curve_point = F.struct(
        "horizon",
        rounded_mean(F.col("price_total"), F.col("observations")).alias("mean"),
    )
    curves = horizon_totals.groupBy(*ROUTE_CLASS).agg(
        F.collect_list(curve_point).alias("one_per_horizon")
    )
    points_with_distance = F.transform(
        "one_per_horizon",
        lambda point: F.struct(
            F.abs(point["horizon"] - lead_days()), point.alias("point")
        ),
    )
    nearest_point = F.when(
        is_dated_observation() & (lead_days() >= 0),
        F.array_min(points_with_distance)["point"],
    )
    matched = join_by_key(
        deduplicate_tickets(requests), curves, ROUTE_CLASS
    ).withColumn("nearest", nearest_point)
    return matched.select(
        "request_id",
        "price",
        F.col("nearest.horizon").alias("horizon_days"),
        F.col("nearest.mean").alias("optimal_price"),
        deal_verdict(F.col("price"), F.col("nearest.mean")).alias("verdict"),
    )


def find_cheaper_nearby_dates(
    requests: DataFrame, quotes: DataFrame, max_offset_days: int = 3
) -> DataFrame:
    """Return each ticket's lowest current fare on another date within ``max_offset_days``, if it is cheaper."""
    valid_quotes = quotes.filter(all_not_null(*ROUTE_DATE)).select(
        *ROUTE_DATE, *RECENCY_ORDER, *FARES
    )
    latest_quotes = get_latest_quotes(valid_quotes).withColumnRenamed(
        "departure_date", "alternative_date"
    )
    offsets = [days for days in range(-max_offset_days, max_offset_days + 1) if days]
    candidates = (
        deduplicate_tickets(
            requests.filter(is_dated_observation() & is_valid_fare_class())
        )
        .withColumn("shift_days", F.explode(F.lit(offsets)))
        .withColumn("alternative_date", F.date_add("departure_date", "shift_days"))
        .filter(F.col("alternative_date") >= F.col("booking_date"))
    )
    fare = fare_for_class(F.col("fare_class"))
    cheaper_fares = (
        join_by_key(candidates, latest_quotes, [*ROUTE, "alternative_date"], "inner")
        .filter((fare > 0) & (fare < F.col("price")))
        .select(
            "request_id",
            "alternative_date",
            fare.alias("alternative_fare"),
            "shift_days",
            (F.col("price") - fare).cast(MONEY).alias("saving"),
            F.abs("shift_days").alias("distance"),
        )
    )
    return first_per_key(
        cheaper_fares, ["request_id"], ["alternative_fare", "distance", "shift_days"]
    ).drop("distance")
