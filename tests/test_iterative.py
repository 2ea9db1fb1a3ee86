"""Test the iterative operators against brute-force reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from fareloom.models.fare_index import fit_fare_index
from fareloom.operators.connections import find_cheapest_paths
from fareloom.operators.history import get_price_history
from fareloom.operators.ordered import PRICE_BAND_WIDTH, histogram_median
from fareloom.operators.outliers import compute_trimmed_means
from fareloom.schema import ROUTE_CLASS
from tests.support import make_table, collect_sorted_rows


def reference_trim_outliers(prices: list[Fraction]) -> tuple:
    remaining, iterations = prices, 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(prices) - len(remaining),
                iterations,
                pytest.approx(float(mean), rel=1e-12),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    ("large_group_rows", "tail_prices"), [(0, 4), (0, 500), (10**6, 500)]
)
def test_trimming_matches_brute_force_for_small_and_large_groups(
    spark, small, settings, large_group_rows, tail_prices
):
    settings({"spark.fareloom.largeGroupRows": large_group_rows})
    edge_cases = {
        "on the limit": [100] * 9 + [200],
        "past the limit": [100] * 10 + [200],
        "many steps": [100] * 40 + [1] + [100 + 4**power for power in range(1, 14)],
        "dearest": ["9999999999.99"] * 30 + ["0.01", None, 0, -1],
        "single": [5],
    }
    edge_case_rows = [
        {"origin": name, "price": price}
        for name, prices in edge_cases.items()
        for price in prices
    ]
    observations = small.observations.union(
        make_table(spark, "fare_observations", edge_case_rows)
    )
    groups = defaultdict(list)
    for row in get_price_history(observations).collect():
        groups[row.origin, row.destination, row.fare_class].append(Fraction(row.price))
    actual = {
        row[:3]: row[3:]
        for row in compute_trimmed_means(
            observations, tail_prices=tail_prices
        ).collect()
    }
    assert actual == {
        key: reference_trim_outliers(prices) for key, prices in groups.items()
    }
    assert actual["on the limit", "CDG", "Economy"][:3] == (10, 0, 0)
    assert actual["many steps", "CDG", "Economy"][2] > 10


def reference_chains(observations) -> list[tuple]:
    legs_by_month = defaultdict(dict)
    for row in (
        get_price_history(observations)
        .where("fare_class = 'Economy' AND origin <> destination")
        .collect()
    ):
        legs, leg = legs_by_month[str(row.departure_date.replace(day=1))], (
            row.origin,
            row.destination,
        )
        legs[leg] = min(row.price, legs.get(leg, row.price))
    result = []
    for month, legs in legs_by_month.items():
        best = {leg: (fare, 1) for leg, fare in legs.items()}
        for via, start, end in product(
            {airport for leg in legs for airport in leg}, repeat=3
        ):
            if (start, via) in best and (via, end) in best:
                candidate = tuple(map(sum, zip(best[start, via], best[via, end])))
                best[start, end] = min(candidate, best.get((start, end), candidate))
        result += [
            (*leg, month, str(fare), str(best[leg][0]), best[leg][1])
            for leg, fare in legs.items()
        ]
    return sorted(result)


@pytest.mark.parametrize("min_hub_legs", [1, 1000])
def test_cheapest_paths_match_all_pairs_shortest_paths(spark, awkward, min_hub_legs):
    rng = random.Random(3)
    legs = [
        {
            "origin": f"R{rng.randrange(rng.choice([3, 30]))}",
            "destination": f"R{rng.randrange(30)}",
            "departure_date": rng.choice(["2024-05-01", "2024-05-31", "2024-06-01"]),
            "price": rng.choice([10, 10, 20, 30, 50, 90, 200]),
        }
        for _ in range(360)
    ]
    legs += [
        {"origin": f"L{stop}", "destination": f"L{stop + 1}", "price": 1}
        for stop in range(9)
    ]
    legs += [{"origin": "L0", "destination": "L9", "price": "9.01"}]
    legs += [
        {"origin": f"T{a}", "destination": f"T{b}", "price": b - a}
        for a, b in ((0, 1), (1, 8), (0, 8))
    ]
    observations = awkward.observations.union(
        make_table(spark, "fare_observations", legs)
    )
    actual = collect_sorted_rows(find_cheapest_paths(observations, min_hub_legs))
    assert actual == reference_chains(observations)
    assert {
        ("L0", "L9", "2024-07-01", "9.01", "9.00", 9),
        ("T0", "T8", "2024-07-01", "8.00", "8.00", 1),
    } <= set(actual)


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_fare_index_matches_observed_totals_per_route_and_month(request, tables):
    cells = fit_fare_index(request.getfixturevalue(tables).observations).toPandas()
    cells["real"], cells["expected"] = (
        cells.observations * cells.avg_price,
        cells.observations * cells.expected_price,
    )
    for group_keys in (list(ROUTE_CLASS), ["month_start"]):
        sums = cells.groupby(group_keys)[["real", "expected"]].sum()
        assert sums.expected.to_numpy() == pytest.approx(sums.real.to_numpy(), rel=1e-8)
    pairs = cells.merge(cells, on=list(ROUTE_CLASS))
    price_ratios = (pairs.expected_price_x / pairs.expected_price_y).groupby(
        [pairs.month_start_x, pairs.month_start_y]
    )
    assert (price_ratios.max() / price_ratios.min()).max() == pytest.approx(1)


def test_fare_index_fit_is_independent_of_coupled_month_limit(awkward):
    fully_coupled, partially_coupled = (
        {
            row[:4]: row.expected_price
            for row in fit_fare_index(awkward.observations, coupled_months).collect()
        }
        for coupled_months in (100, 3)
    )
    assert partially_coupled == pytest.approx(fully_coupled, rel=1e-5)


def test_fare_index_recovers_exact_factors_with_sparse_route_overlap(spark):
    def make_cell_rows(route, month, row_count):
        price = (10 + len(route)) * 3 ** (month % 7)
        return [
            {"origin": route, "departure_date": f"2024-{month:02d}-15", "price": price}
        ] * row_count

    connected = [
        row
        for month in range(1, 10)
        for offset in (0, 1)
        for row in make_cell_rows("x" * month, month + offset, 400 ** (month % 2))
    ]
    disconnected = (
        make_cell_rows("apart", 11, 2)
        + make_cell_rows("apart", 12, 1)
        + [{"origin": "alone", "departure_date": "2019-01-01"}]
    )
    for row in fit_fare_index(
        make_table(spark, "fare_observations", connected + disconnected)
    ).collect():
        assert row.expected_price == pytest.approx(row.avg_price, rel=1e-6)


def test_medians_are_exact_across_price_bands(spark):
    rng = random.Random(5)
    groups = {
        f"G{size}": [rng.randrange(-3, 12) * PRICE_BAND_WIDTH // 2 for _ in range(size)]
        for size in range(1, 30)
    }
    observations = make_table(
        spark,
        "fare_observations",
        [{"origin": key, "price": price} for key in groups for price in groups[key]],
    )
    histogram = observations.groupBy("origin", "price").agg(F.count("*").alias("rows"))
    actual = {
        row.origin: row.price
        for row in histogram_median(histogram, ["origin"], "price").collect()
    }
    assert actual == {
        key: sorted(prices)[(len(prices) - 1) // 2] for key, prices in groups.items()
    }
