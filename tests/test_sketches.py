"""Compare sketch estimates with exact results, on inputs large enough to force approximation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fareloom.operators import sketches
from fareloom.plans.prices import approx_distinct_trips, approx_fare_quartiles
from fareloom.plans.tickets import approx_top_requested_routes
from fareloom.schema import ROUTE, ROUTE_CLASS, TRIP
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_quartiles_are_observed_prices_within_rank_error(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    prices_by_key = defaultdict(list)
    for *key, price in (
        dataset.observations.select(*ROUTE_CLASS, "price")
        .dropna()
        .filter("price > 0")
        .collect()
    ):
        prices_by_key[tuple(key)].append(price)
    actual = approx_fare_quartiles(spark, dataset.folder).collect()
    assert len(actual) == len(prices_by_key)
    for row in actual:
        prices = prices_by_key[row[:3]]
        assert (row.observations, row.min_price, row.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[5:8]):
            assert estimate in prices
            assert sum(price < estimate for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.01
            ) * len(prices)


def test_distinct_trip_counts_are_exact_at_low_cardinality(spark, awkward):
    trips_by_period = defaultdict(list)
    for trip in collect_sorted_rows(awkward.observations.select(*TRIP).dropna()):
        for period in (trip[2][:7], trip[2][:4], "all"):
            trips_by_period[period].append(trip)
    expected = [
        (period, len(trips), len({t[:2] for t in trips}), len(set(trips)))
        for period, trips in trips_by_period.items()
    ]
    assert collect_sorted_rows(approx_distinct_trips(spark, awkward.folder)) == sorted(
        expected
    )


def test_high_cardinality_trip_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    trips_df = spark.range(200_000).selectExpr(
        "string(id div 4) AS origin",
        "'CDG' AS destination",
        "make_date(2024, 1 + id % 4, 1) AS departure_date",
        "'' AS fare_class",
    )

    def collect_estimates(df):
        return collect_sorted_rows(
            sketches.distinct_trips_by_period(
                sketches.build_monthly_trip_sketches(df)
            ).drop("row_count")
        )

    estimates = collect_estimates(trips_df.coalesce(1))
    assert estimates[-1] == (
        "all",
        pytest.approx(50_000, rel=0.05),
        pytest.approx(200_000, rel=0.05),
    )
    assert collect_estimates(trips_df.union(trips_df).repartition(5)) == estimates


def test_frequent_routes_meet_error_bounds_on_long_tailed_data(spark):
    total_requests = 200_000
    exact_counts = {"third": 66_000, "just in": 1000, "between": 700, "just out": 499}
    origin, start = F.col("id").cast("string"), 0
    for name, count in exact_counts.items():
        origin = F.when(F.col("id").between(start, start + count - 1), name).otherwise(
            origin
        )
        start = start + count
    requests_df = spark.range(total_requests).select(
        "id", origin.alias("origin"), F.lit('"-').alias("destination")
    )
    for input_df in (requests_df.coalesce(1), requests_df.orderBy(F.xxhash64("id"))):
        rows_by_origin = {
            row.origin: row for row in sketches.find_frequent_routes(input_df).collect()
        }
        assert (
            {"third", "just in"}
            <= set(rows_by_origin)
            <= {"third", "just in", "between"}
        )
        for name, row in rows_by_origin.items():
            assert (row.destination, row.total_requests) == ('"-', total_requests)
            assert (
                abs(row.approx_requests - exact_counts[name]) <= 0.0025 * total_requests
            )


def test_frequent_route_counts_are_exact_at_low_cardinality(spark, awkward):
    exact_counts = Counter(
        collect_sorted_rows(awkward.requests.select(*ROUTE).dropna())
    )
    estimates = {
        row[:2]: row.approx_requests
        for row in approx_top_requested_routes(spark, awkward.folder).collect()
    }
    assert {
        route
        for route, count in exact_counts.items()
        if count >= 0.005 * exact_counts.total()
    } <= set(estimates)
    assert all(
        count == exact_counts[route] >= 0.0025 * exact_counts.total()
        for route, count in estimates.items()
    )
