"""Test random forests, forecasts and verdicts: held-out accuracy, save/load round trips and hand-computed prices."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from fareloom.models import curve_clusters, evaluation
from fareloom.models.curve_clusters import cluster_routes
from fareloom.models.features import (
    build_labelled_history,
    with_data_split,
    with_trip_features,
)
from fareloom.models.forecast import Forecaster, ForecastRules
from fareloom.models.forest import FareModels, ForestSettings
from fareloom.operators.cleansing import deduplicate_tickets
from fareloom.operators.history import base_price_lookup
from fareloom.plans.features import train_test_split
from fareloom.schema import HORIZONS, TRIP
from fareloom.sources.scratch import materialize
from tests.support import day, get_final_plan, make_table, collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic prices that fall by 0.4% for each day of lead time."""
    rng = random.Random(1)
    rows = []
    for _ in range(4000):
        departure = day("2022-01-01") + datetime.timedelta(rng.randrange(1095))
        lead_days = rng.randrange(91)
        rows.append(
            {
                "departure_date": departure,
                "booking_date": departure - datetime.timedelta(lead_days),
                "price": 1200 - 4 * lead_days,
            }
        )
    return make_table(
        spark,
        "fare_observations",
        rows + [{"fare_class": "First", "departure_date": "2024-01-01"}],
    )


def make_formula_models(formula: str, history) -> FareModels:
    stage = SQLTransformer(
        statement=f"SELECT *, double({formula}) AS _prediction FROM __THIS__"
    )
    return FareModels({"Economy": PipelineModel([stage])}, base_price_lookup(history))


def test_train_test_split_is_proportional_and_stable_as_history_grows(spark, medium):
    split = train_test_split(spark, medium.folder)
    assert (
        split.count() == medium.observations.select("observation_id").distinct().count()
    )
    df = with_data_split(medium.observations.distinct())
    for group_keys in (
        ["fare_class"],
        ["origin", "destination"],
        [F.year("departure_date")],
        [],
    ):
        groups = df.groupBy(*group_keys).agg(
            F.count("*").alias("size"), F.avg((df.data_split == "train").cast("int"))
        )
        assert all(
            0.77 < group[-1] < 0.83 for group in groups.where("size >= 2000").collect()
        )
    subset = with_data_split(medium.observations.where("price > 200").repartition(3))
    assert subset.select(*split.columns).subtract(split).isEmpty()


def test_backtest_trains_only_on_earlier_years(planted, lookups):
    labelled = build_labelled_history(planted, lookups)
    report = {
        row.test_year: row
        for row in evaluation.backtest_by_year(
            labelled, [2022, 2023, 2024], SMALL_FOREST_SETTINGS
        ).collect()
    }
    economy_pdf = (
        labelled.where("fare_class = 'Economy'")
        .toPandas()
        .rename(columns={"pct_change": "label"})
    )
    assert sorted(report) == [2023, 2024]
    for year, row in report.items():
        train = economy_pdf[economy_pdf.dep_year < year].label
        test = economy_pdf[economy_pdf.dep_year == year].label
        assert (row.fare_class, row.train_rows, row.test_rows) == (
            "Economy",
            len(train),
            len(test),
        )
        assert row.baseline_mae == pytest.approx((test - train.mean()).abs().mean())
        assert row.mae <= row.rmse < row.baseline_rmse / 2
    perturbed = labelled.withColumn(
        "pct_change",
        F.col("pct_change") * F.when(F.col("dep_year") == 2024, -1).otherwise(1),
    )
    [perturbed_metrics] = evaluation.backtest_by_year(
        perturbed, [2023], SMALL_FOREST_SETTINGS
    ).collect()
    assert perturbed_metrics.mae == pytest.approx(report[2023].mae, rel=1e-12)


def test_tuning_selects_depth_with_lowest_error(spark, planted, lookups, tmp_path):
    report, best_models = evaluation.choose_depths(
        build_labelled_history(planted, lookups), 2024, [1, 4], SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_rows(report, "fare_class", "max_depth", "is_best") == [
        ("Economy", 1, False),
        ("Economy", 4, True),
    ]
    assert report.where("validation_mae >= baseline_mae").isEmpty()
    best_models.save(spark, str(tmp_path))
    assert FareModels.load(spark, str(tmp_path)).forest("Economy").getMaxDepth() == 4


def test_forecasts_and_verdicts_match_hand_computed_values(spark, lookups):
    formula = "CASE days_until_departure WHEN 0 THEN 0.45 WHEN 60 THEN 0 WHEN 90 THEN 0.1 ELSE -0.25 END"
    history_rows = [
        {"price": 80},
        {"price": 120},
        {"departure_date": "2019-01-01", "price": 400},
        {"fare_class": "First"},
    ]
    models = make_formula_models(
        formula, make_table(spark, "fare_observations", history_rows)
    )
    cases = [
        ({"price": "74.99"}, (None, 75.0, 15, "Good Deal")),
        (
            {"price": 75, "booking_date": "2024-05-13"},
            (None, 75.0, 15, "Not a Good Deal"),
        ),
        ({"departure_date": "2025-07-14"}, (None, 85.0, 15, "Not a Good Deal")),
        ({"departure_date": "2025-03-04"}, (None, 150.0, 15, "Good Deal")),
        ({"booking_date": None, "price": 0}, ("missing_field", None, None, None)),
        ({"price": 0, "booking_date": "2025-01-01"}, ("bad_price", None, None, None)),
        (
            {"booking_date": "2025-01-01", "fare_class": "x"},
            ("booked_after_departure", None, None, None),
        ),
        ({"fare_class": "economy"}, ("unknown_class", None, None, None)),
        ({"origin": "AMS"}, ("no_history", None, None, None)),
        ({"fare_class": "First"}, (None, 100.0, 0, "Not a Good Deal")),
    ]
    tickets = make_table(spark, "deal_requests", [ticket for ticket, _ in cases])
    forecaster = Forecaster.of(models, lookups)
    verdicts = collect_sorted_rows(
        forecaster.verdicts(tickets),
        "request_id",
        "reason",
        "optimal_price",
        "best_horizon",
        "verdict",
    )
    assert [row[1:] for row in verdicts] == [expected for _, expected in cases]

    curves = forecaster.curves(tickets)
    assert curves.count() == 5 * 5
    holiday_curve = dict(
        collect_sorted_rows(
            curves.where("request_id = 3"), "horizon_days", "predicted_price"
        )
    )
    assert holiday_curve == pytest.approx({0: 150, 15: 85, 45: 85, 60: 110, 90: 120})

    nearest_verdicts = Forecaster.of(
        models, lookups, ForecastRules(optimal="nearest")
    ).verdicts(tickets)
    assert collect_sorted_rows(
        nearest_verdicts.where("request_id = 2"),
        "optimal_price",
        "best_horizon",
        "verdict",
    ) == [(100, 60, "Good Deal")]


def test_verdict_evaluation_matches_brute_force(awkward):
    verdicts = Forecaster.of(
        make_formula_models("-0.5", awkward.observations), awkward.lookups
    ).verdicts(deduplicate_tickets(awkward.requests))
    offers_by_trip = defaultdict(list)
    for offer in awkward.observations.dropna().where("price > 0").collect():
        offers_by_trip[tuple(offer[name] for name in TRIP)].append(offer)
    expected = {}
    for ticket in verdicts.where("reason IS NULL").collect():
        trip_offers = offers_by_trip[tuple(ticket[name] for name in TRIP)]
        later_price = min(
            (
                o.price
                for o in trip_offers
                if ticket.booking_date < o.booking_date <= o.departure_date
            ),
            default=None,
        )
        expected[ticket.request_id] = (
            later_price,
            later_price
            and (ticket.verdict == "Good Deal") == (later_price >= ticket.price),
        )
    actual = evaluation.evaluate_verdicts(verdicts, awkward.observations).collect()
    assert {
        row.request_id: (row.later_price, row.verdict_right) for row in actual
    } == expected
    assert {is_correct for _, is_correct in expected.values()} == {True, False, None}


@pytest.mark.parametrize("routes", [1, 3])
def test_few_distinct_profiles_get_separate_clusters(spark, routes):
    rows = [
        {
            "origin": f"R{slope}",
            "booking_date": day("2024-07-10") - datetime.timedelta(lead_days),
            "price": 500 - slope * lead_days,
        }
        for slope in range(routes)
        for lead_days in HORIZONS
    ]
    clustered = cluster_routes(
        make_table(spark, "fare_observations", [*rows, {"origin": "one horizon"}])
    )
    assert collect_sorted_rows(clustered, "cluster_id") == [
        (cluster,) for cluster in range(routes)
    ]


def test_clustering_logs_non_convergence(small, monkeypatch, caplog):
    monkeypatch.setattr(curve_clusters, "MAX_ITERATIONS", 1)
    cluster_routes(small.observations, starts=1)
    assert "not settled" in caplog.text


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize(
    ("routes", "join"), [(10, "BroadcastHashJoin"), (30_000, "SortMergeJoin")]
)
def test_base_prices_are_broadcast_only_for_few_routes(
    spark, lookups, routes, join, stored
):
    origins = spark.range(routes).select(F.col("id").cast("string").alias("origin"))
    history = materialize(
        origins.crossJoin(make_table(spark, "fare_observations", [{}]).drop("origin"))
    )
    prices = base_price_lookup(history)
    forecaster = Forecaster.of(
        FareModels({}, materialize(prices) if stored else prices), lookups
    )
    verdicts = forecaster.verdicts(
        make_table(spark, "deal_requests", [{"origin": "7", "price": 99}])
    )
    [price_join] = [
        line
        for line in get_final_plan(verdicts).splitlines()
        if "Join" in line and "_lookup_origin" in line
    ]
    assert join in price_join
    assert collect_sorted_rows(verdicts, "base_price", "verdict") == [
        (100.0, "Good Deal")
    ]
