"""Fare model training, inference and evaluation. Each query fits its own models."""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.jobs import training
from fareloom.jobs.full_run import run_end_to_end
from fareloom.jobs.lake import Lake
from fareloom.models import evaluation
from fareloom.models.curve_clusters import cluster_routes
from fareloom.models.drift import feature_drift
from fareloom.models.features import (
    build_labelled_fact,
    build_labelled_history,
    with_trip_features,
)
from fareloom.models.forecast import Forecaster, ForecastRules
from fareloom.models.forest import CELL_KEY, FareModels
from fareloom.operators.cleansing import deduplicate_tickets
from fareloom.operators.history import base_price_lookup
from fareloom.operators.paging import recorded_pages
from fareloom.plans.warehouse import lake_with_star_schema
from fareloom.schema import TRIP
from fareloom.sources.inputs import Inputs

# The fact table has no booking dates, so lead times are measured from the start of its history.
HISTORY_START = datetime.date(2019, 1, 1)
VERDICT = ("reason", "base_price", "optimal_price", "best_horizon", "verdict")


def train_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest per fare class, and return every observation's label and prediction."""
    inputs = Inputs(spark, data_dir)
    models = training.train_models(
        inputs.observations, inputs.lookups, Lake.new(spark).models
    )
    predictions = training.predict_labelled(
        models, build_labelled_history(inputs.observations, inputs.lookups)
    )
    return predictions.select(
        "observation_id", "fare_class", "data_split", "pct_change", "predicted_change"
    )


def train_from_flight_fact(
    spark: SparkSession, data_dir: str, as_of: datetime.date = HISTORY_START
) -> DataFrame:
    """Write the flight fact table, train and save models on it, and return every fare's label and prediction."""
    lake = lake_with_star_schema(Inputs(spark, data_dir))
    models = training.train_on_fact(lake.fact.read(), as_of, lake.models)
    return training.predict_labelled(
        models, build_labelled_fact(lake.fact.read(), as_of)
    ).select(
        *TRIP,
        "price",
        "days_until_departure",
        "holiday_flag",
        "pct_change",
        "data_split",
        "predicted_change"
    )


def predict_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's price change at its lead time with both the in-memory and the reloaded models."""
    inputs = Inputs(spark, data_dir)
    model_dir = Lake.new(spark).models
    models = training.train_models(inputs.observations, inputs.lookups, model_dir)
    features_df = with_trip_features(
        deduplicate_tickets(inputs.requests), inputs.lookups
    ).select("request_id", *CELL_KEY)
    return FareModels.load(spark, model_dir).predict(
        models.predict(features_df), "reloaded_change"
    )


def forecast_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each valid request's price at 0, 15, 45, 60 and 90 days before departure."""
    inputs = Inputs(spark, data_dir)
    forecaster = training.saved_forecaster(
        train_and_save_models(inputs), inputs.lookups
    )
    return forecaster.curves(deduplicate_tickets(inputs.requests))


def score_deal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request judged 'Good Deal' or 'Not a Good Deal' against its lowest forecast price."""
    inputs = Inputs(spark, data_dir)
    verdicts = training.score_requests(
        inputs.requests, train_and_save_models(inputs), inputs.lookups
    )
    return verdicts.select("request_id", "price", *VERDICT)


def score_deal_requests_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request against the forecast at the horizon nearest to its lead time."""
    inputs = Inputs(spark, data_dir)
    rules = ForecastRules(optimal="nearest")
    verdicts = training.score_requests(
        inputs.requests, train_and_save_models(inputs), inputs.lookups, rules
    )
    forecast_cols = [
        F.col("best_horizon").alias("horizon_days"),
        "holiday_flag",
        "base_price",
        "predicted_change",
    ]
    return verdicts.select(
        "request_id", "price", "reason", *forecast_cols, "optimal_price", "verdict"
    )


def watchlist_to_verdicts_run(
    spark: SparkSession, data_dir: str, as_of: datetime.date = HISTORY_START
) -> DataFrame:
    """Run the pipeline end to end: ingest the watched routes, build every layer, train models and score requests."""
    inputs = Inputs(spark, data_dir)
    watched_routes = inputs.table("watched_routes")
    fetch_pages = partial(recorded_pages, calls=inputs.table("api_calls"))
    verdicts = run_end_to_end(
        Lake.new(spark),
        watched_routes,
        fetch_pages,
        inputs.requests,
        as_of,
        inputs.lookups,
    )
    return verdicts.select("request_id", "price", "history_rows", *VERDICT)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each year's requests and the training history, to indicate when to retrain."""
    inputs = Inputs(spark, data_dir)
    return feature_drift(inputs.requests, inputs.observations, inputs.lookups)


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of lead time, month, weekday and holiday flag for each fare class."""
    inputs = Inputs(spark, data_dir)
    return evaluation.feature_importances(
        spark, training.fit_models(inputs.observations, inputs.lookups)
    )


def backtest_fare_models(
    spark: SparkSession, data_dir: str, test_years: Sequence[int] = (2023, 2024)
) -> DataFrame:
    """Backtest each test year with models trained on earlier years, comparing errors with a constant baseline."""
    inputs = Inputs(spark, data_dir)
    return evaluation.backtest_by_year(
        build_labelled_history(inputs.observations, inputs.lookups), test_years
    )


def tune_fare_models(
    spark: SparkSession, data_dir: str, validation_year: int = 2024
) -> DataFrame:
    """Tune tree depth per fare class on held-out departures, save the best models, and return all validation errors."""
    inputs = Inputs(spark, data_dir)
    report, best_models = evaluation.choose_depths(
        build_labelled_history(inputs.observations, inputs.lookups), validation_year
    )
    replace(best_models, base_prices=base_price_lookup(inputs.observations)).save(
        spark, Lake.new(spark).models
    )
    return report


def backtest_deal_verdicts(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Score a year's tickets with models trained only on earlier departures, then check for lower later prices."""
    inputs = Inputs(spark, data_dir)
    start, end = (F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in (year, year + 1))
    departure_date = F.col("departure_date")
    train_df = inputs.observations.filter(departure_date < start)
    forecaster = Forecaster.of(
        training.fit_models(train_df, inputs.lookups), inputs.lookups
    )
    in_year = (departure_date >= start) & (departure_date < end)
    verdicts = forecaster.verdicts(deduplicate_tickets(inputs.requests.filter(in_year)))
    return evaluation.evaluate_verdicts(verdicts, inputs.observations.filter(in_year))


def route_booking_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into three clusters by the shape of their booking curve."""
    return cluster_routes(Inputs(spark, data_dir).observations)


def train_and_save_models(data: Inputs) -> str:
    """Train and save models on the input observations, and return the model directory."""
    model_dir = Lake.new(data.spark).models
    training.train_models(data.observations, data.lookups, model_dir)
    return model_dir
