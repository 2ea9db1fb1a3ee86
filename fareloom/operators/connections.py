"""Search for connecting itineraries that cover a route with separate economy tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import month_start
from fareloom.functions.money import from_cents, price_to_cents
from fareloom.operators.history import is_valid_observation
from fareloom.operators.joins import join_by_key, union_batches, semi_join_by_key
from fareloom.operators.ordered import first_per_key
from fareloom.schema import MONEY, ROUTE
from fareloom.sources.scratch import materialize, scratch_folder

MARKET_KEY = ("departure_date", "currency_code")
LEG_KEY = (*ROUTE, "month_start")
MIN_HUB_LEGS = 32


def find_cheaper_connections(quotes: DataFrame) -> DataFrame:
    """Find the cheapest two-leg connection that costs less than each direct leg, for the same date and currency.

    Joining arrivals to departures would produce every pair of legs at a hub. Instead, each direct
    leg joins to the neighbours of its lower-degree endpoint and looks up the closing leg. This is
    the standard triangle enumeration bound: the work for a spoke-to-hub leg is the spoke's degree.
    """
    is_valid = (
        all_not_null(*MARKET_KEY)
        & (F.col("origin") != F.col("destination"))
        & (F.col("economy") > 0)
    )
    legs = materialize(
        quotes.filter(is_valid)
        .groupBy(*ROUTE, *MARKET_KEY)
        .agg(F.min("economy").alias("fare"))
    )

    # Explode each leg into one row per endpoint: outbound at its origin and inbound at its destination.
    endpoint_key = [*MARKET_KEY, "airport", "leaving"]
    endpoints = F.array(
        F.struct(
            F.col("origin").alias("airport"),
            F.lit(True).alias("leaving"),
            F.col("destination").alias("other"),
        ),
        F.struct(
            F.col("destination").alias("airport"),
            F.lit(False).alias("leaving"),
            F.col("origin").alias("other"),
        ),
    )
    adjacency = legs.select(*MARKET_KEY, "fare", F.inline(endpoints))
    degrees = adjacency.groupBy(*endpoint_key).agg(
        F.count("*").alias("degree"), F.min("fare").alias("cheapest")
    )
    direct_legs = first_per_key(
        join_by_key(legs.select("*", F.inline(endpoints)), degrees, endpoint_key).drop(
            "other"
        ),
        [*ROUTE, *MARKET_KEY],
        ["degree", "leaving"],
        F.sum("cheapest").alias("cheapest"),
    )
    candidate_legs = direct_legs.filter(
        F.col("cheapest") < F.col("fare")
    ).withColumnRenamed("fare", "direct_fare")

    neighbours = adjacency.withColumnsRenamed(
        {"other": "via_airport", "fare": "near_fare"}
    )
    is_outbound = F.col("leaving")
    via = F.col("via_airport")
    candidate_paths = (
        candidate_legs.join(neighbours, endpoint_key)
        .filter(F.col("near_fare") < F.col("direct_fare"))
        .withColumn("closing_from", F.when(is_outbound, via).otherwise(F.col("origin")))
        .withColumn(
            "closing_to", F.when(is_outbound, F.col("destination")).otherwise(via)
        )
    )
    closing_legs = legs.withColumnsRenamed(
        {"origin": "closing_from", "destination": "closing_to"}
    )
    connections = (
        candidate_paths.join(closing_legs, [*MARKET_KEY, "closing_from", "closing_to"])
        .select(
            *ROUTE,
            *MARKET_KEY,
            "direct_fare",
            via,
            (F.col("near_fare") + F.col("fare")).alias("via_fare"),
        )
        .filter(F.col("via_fare") < F.col("direct_fare"))
    )
    return first_per_key(
        connections, [*ROUTE, *MARKET_KEY], ["via_fare", "via_airport"]
    ).withColumns(
        {
            "via_fare": F.col("via_fare").cast(MONEY),
            "saving": (F.col("direct_fare") - F.col("via_fare")).cast(MONEY),
        }
    )


def find_cheapest_paths(
    observations: DataFrame, min_hub_legs: int = MIN_HUB_LEGS
) -> DataFrame:
    """Find the cheapest path of economy legs for each route and month, breaking ties by fewest legs.

    Shortest paths for all origins and months are relaxed together, one leg per iteration, until no
    path improves. Only paths that improved in the previous iteration are extended, and only while
    they could still cost less than a direct fare. Each iteration materializes only its improvements
    and compares only against known paths for the origins and months still in the frontier.

    Extending every path that reaches a hub would cross join the hub's arrivals and departures.
    Paths from non-hub origins therefore stop at their first hub and are joined to that hub's own
    paths at the end, for the required destinations only.
    """
    is_valid = (
        is_valid_observation()
        & (F.col("fare_class") == "Economy")
        & (F.col("origin") != F.col("destination"))
    )
    grouped_fares = observations.filter(is_valid).groupBy(
        *ROUTE, month_start().alias("month_start")
    )
    with scratch_folder(observations.sparkSession) as scratch:
        min_fares = materialize(
            grouped_fares.agg(price_to_cents(F.min("price")).alias("cents")), scratch
        )
        legs = materialize(_with_search_bounds(min_fares, min_hub_legs), scratch)
        can_extend = (F.col("cents") < F.col("reach")) & (
            F.col("from_hub") | ~F.col("at_hub")
        )
        path_batches = [legs]
        while not (frontier := path_batches[-1].filter(can_extend)).isEmpty():
            active_keys = frontier.select("origin", "month_start").distinct()
            known_paths = semi_join_by_key(
                union_batches(path_batches), active_keys, active_keys.columns
            )
            best_paths = first_per_key(
                known_paths.unionByName(_extend_paths(frontier, legs)),
                LEG_KEY,
                ["cents", "legs"],
            )
            path_batches.append(
                materialize(
                    best_paths.filter(F.col("legs") > len(path_batches)), scratch
                )
            )
        paths = materialize(
            first_per_key(union_batches(path_batches), LEG_KEY, ["cents", "legs"]),
            scratch,
        )
        return materialize(_select_best_path_per_leg(legs, paths))


def _with_search_bounds(legs: DataFrame, min_hub_legs: int) -> DataFrame:
    """Initialize each leg as a one-leg path, with hub flags for both endpoints and its origin's pruning bounds.

    A path is pruned once its cost reaches ``dearest``, the origin's highest direct fare. It is no
    longer extended once it costs at least ``reach``, where even the cheapest inbound leg to any of
    the origin's destinations could not improve on the direct fare. Hub paths are reused by all
    origins, so hubs use the month's maximum bounds. A month with m legs has at most sqrt(m) hubs.
    """
    destination_key = ["destination", "month_start"]
    origin_key = ["origin", "month_start"]
    min_inbound_fares = legs.groupBy(*destination_key).agg(
        F.min("cents").alias("last_leg")
    )
    origin_stats = (
        join_by_key(legs, min_inbound_fares, destination_key)
        .groupBy(*origin_key)
        .agg(
            F.count("*").alias("degree"),
            F.max(F.col("cents") - F.col("last_leg")).alias("reach"),
            F.max("cents").alias("dearest"),
        )
    )
    bounds = ("reach", "dearest")
    monthly_stats = origin_stats.groupBy("month_start").agg(
        F.sum("degree").alias("month_legs"),
        *(F.max(bound).alias(f"month_{bound}") for bound in bounds),
    )
    is_hub = F.col("degree") >= F.greatest(F.sqrt("month_legs"), F.lit(min_hub_legs))
    origin_stats = join_by_key(origin_stats, monthly_stats, ["month_start"]).select(
        *origin_key,
        is_hub.alias("from_hub"),
        *(
            F.when(is_hub, F.col(f"month_{bound}")).otherwise(F.col(bound)).alias(bound)
            for bound in bounds
        ),
    )
    hub_flags = origin_stats.select(*origin_key, "from_hub").toDF(
        *destination_key, "at_hub"
    )
    legs_with_bounds = join_by_key(
        join_by_key(legs, origin_stats, origin_key), hub_flags, destination_key
    )
    return legs_with_bounds.fillna(False, "at_hub").withColumn("legs", F.lit(1))


def _extend_paths(paths: DataFrame, legs: DataFrame) -> DataFrame:
    next_legs = legs.select(*LEG_KEY, "cents", "at_hub").toDF(
        "stop", "destination", "month_start", "extra", "at_hub"
    )
    return (
        paths.drop("at_hub")
        .withColumnRenamed("destination", "stop")
        .join(next_legs, ["stop", "month_start"])
        .withColumns(
            {"cents": F.col("cents") + F.col("extra"), "legs": F.col("legs") + 1}
        )
        .filter(F.col("cents") < F.col("dearest"))
        .select(paths.columns)
    )


def _select_best_path_per_leg(legs: DataFrame, paths: DataFrame) -> DataFrame:
    """Select the cheapest path for each leg, from the search results or from two paths joined at a hub."""
    direct_legs = legs.select(*LEG_KEY, from_cents(F.col("cents")).alias("direct_fare"))
    path_columns = [*LEG_KEY, "cents", "legs"]
    to_hub = paths.filter(F.col("at_hub") & ~F.col("from_hub")).select(path_columns)
    from_hub = (
        paths.filter("from_hub").select(path_columns).withColumnRenamed("origin", "hub")
    )
    through_hub = (
        direct_legs.join(
            to_hub.toDF("origin", "hub", "month_start", "first_cents", "first_legs"),
            ["origin", "month_start"],
        )
        .join(from_hub, ["hub", "destination", "month_start"])
        .withColumns(
            {name: F.col(f"first_{name}") + F.col(name) for name in ("cents", "legs")}
        )
    )
    matched_paths = direct_legs.join(paths.select(path_columns), list(LEG_KEY))
    best_paths = first_per_key(
        matched_paths.union(through_hub.select(matched_paths.columns)),
        LEG_KEY,
        ["cents", "legs"],
    )
    return best_paths.select(
        *LEG_KEY, "direct_fare", from_cents(F.col("cents")).alias("best_fare"), "legs"
    )
