"""Fare model evaluation: yearly backtests, tree depth tuning and feature importances."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareloom.models.features import FEATURES
from fareloom.models.forest import (
    CELL_KEY,
    FareModels,
    ForestSettings,
    fit_forests,
    aggregate_training_cells,
)
from fareloom.operators.joins import broadcast_if_small, join_by_key, union_batches
from fareloom.operators.tickets import with_later_price
from fareloom.session import run_concurrently
from fareloom.sources.files import StoragePath
from fareloom.sources.literals import create_literal_table
from fareloom.sources.scratch import materialize, scratch_folder

YEAR_CELL = (*CELL_KEY, "dep_year")
FEATURE_LABELS = {"dep_month": "month"}


def backtest_by_year(
    labelled: DataFrame,
    test_years: Sequence[int],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute model and mean-label baseline errors per fare class and test year, training on all earlier years.

    Labels are computed within a month, so test data cannot leak into the training rows. Predictions
    are made once per cell and then attached to the test rows in a single join.
    """
    spark = labelled.sparkSession
    with scratch_folder(spark) as scratch:
        rows, cells = _materialize_rows_and_cells(labelled, scratch)

        def fit_and_predict(year: int) -> DataFrame:
            train_cells = cells.filter(F.col("dep_year") < year)
            [models] = fit_forests(train_cells, [settings])
            return _with_baseline(
                models.predict(
                    cells.filter(F.col("dep_year") == year).select(*YEAR_CELL)
                ),
                train_cells,
            )

        predictions = union_batches(
            run_concurrently(
                spark, (partial(fit_and_predict, year) for year in test_years)
            )
        )
        scored = _with_predictions(
            rows.filter(F.col("dep_year").isin(list(test_years))), predictions, scratch
        )
        metrics = scored.groupBy(
            "fare_class", F.col("dep_year").alias("test_year")
        ).agg(
            F.max("train_rows").alias("train_rows"),
            F.count("*").alias("test_rows"),
            _mae("baseline").alias("baseline_mae"),
            _rmse("baseline").alias("baseline_rmse"),
            _mae("predicted_change").alias("mae"),
            _rmse("predicted_change").alias("rmse"),
        )
        return materialize(metrics)


def choose_depths(
    labelled: DataFrame,
    validation_year: int,
    depths: Sequence[int] = (3, 5, 8),
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, FareModels]:
    """Fit models at each depth on the years before ``validation_year`` and validate on the rest.

    Returns the errors per fare class and depth, and the best model per class. Ties go to the smallest depth.
    """
    is_validation = F.col("dep_year") >= validation_year
    with scratch_folder(labelled.sparkSession) as scratch:
        rows, cells = _materialize_rows_and_cells(labelled, scratch)
        train_cells = cells.filter(~is_validation)
        models_by_depth = dict(
            zip(
                depths,
                fit_forests(
                    train_cells,
                    [replace(settings, max_depth=depth) for depth in depths],
                ),
            )
        )
        predictions = cells.filter(is_validation).select(*YEAR_CELL)
        for depth, models in models_by_depth.items():
            predictions = models.predict(predictions, f"depth_{depth}")
        scored = _with_predictions(
            rows.filter(is_validation),
            _with_baseline(predictions, train_cells),
            scratch,
        )
        report = materialize(_depth_report(scored, depths))
    best_depths = report.filter("is_best").select("fare_class", "max_depth").collect()
    return report, FareModels(
        {
            fare_class: models_by_depth[depth].pipelines[fare_class]
            for fare_class, depth in best_depths
        }
    )


def feature_importances(spark: SparkSession, models: FareModels) -> DataFrame:
    """Return feature importances (share of the forest's squared error reduction), ranked within each fare class."""
    rows = [
        {
            "fare_class": fare_class,
            "feature": FEATURE_LABELS.get(feature, feature),
            "importance": importance,
        }
        for fare_class in models.pipelines
        for feature, importance in zip(
            FEATURES, models.forest(fare_class).featureImportances.toArray()
        )
    ]
    rank_window = Window.partitionBy("fare_class").orderBy(
        F.desc("importance"), "feature"
    )
    importances = create_literal_table(
        spark, "fare_class string, feature string, importance double", rows
    )
    return importances.withColumn("importance_rank", F.row_number().over(rank_window))


def evaluate_verdicts(verdicts: DataFrame, observations: DataFrame) -> DataFrame:
    """Check each verdict against later prices: "Good Deal" is correct if the trip never got cheaper."""
    outcomes = with_later_price(verdicts.filter(F.isnotnull("verdict")), observations)
    is_correct = (F.col("verdict") == "Good Deal") == (
        F.col("later_price") >= F.col("price")
    )
    return outcomes.select(
        "request_id",
        "price",
        "optimal_price",
        "verdict",
        "later_price",
        is_correct.alias("verdict_right"),
    )


def _materialize_rows_and_cells(
    labelled: DataFrame, scratch: StoragePath
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows (for absolute errors) and aggregated cells (for training) so labels are computed once."""
    rows = materialize(labelled.select(*YEAR_CELL, "pct_change"), scratch)
    return rows, materialize(aggregate_training_cells(rows, "dep_year"), scratch)


def _with_predictions(
    rows: DataFrame, cell_predictions: DataFrame, scratch: StoragePath
) -> DataFrame:
    return join_by_key(
        rows,
        broadcast_if_small(materialize(cell_predictions, scratch)),
        YEAR_CELL,
        "inner",
    )


def _depth_report(scored: DataFrame, depths: Sequence[int]) -> DataFrame:
    errors = [
        F.struct(
            F.lit(depth).alias("max_depth"),
            _mae(f"depth_{depth}").alias("validation_mae"),
        )
        for depth in depths
    ]
    class_metrics = scored.groupBy("fare_class").agg(
        F.count("*").alias("validation_rows"),
        _mae("baseline").alias("baseline_mae"),
        F.array(errors).alias("errors"),
    )
    rank_window = Window.partitionBy("fare_class").orderBy(
        "validation_mae", "max_depth"
    )
    return (
        class_metrics.select("*", F.inline("errors"))
        .select(
            "fare_class",
            "max_depth",
            "validation_rows",
            "baseline_mae",
            "validation_mae",
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def _with_baseline(predictions: DataFrame, train_cells: DataFrame) -> DataFrame:
    """Add each fare class's ``train_rows`` and mean label as ``baseline``, dropping classes with no training rows."""
    class_baselines = train_cells.groupBy("fare_class").agg(
        F.sum("rows").alias("train_rows"),
        (F.sum("label_total").cast("double") / F.sum("rows")).alias("baseline"),
    )
    return predictions.join(F.broadcast(class_baselines), "fare_class")


def _mae(prediction_column: str) -> Column:
    return F.avg(F.abs(F.col("pct_change") - F.col(prediction_column)))


def _rmse(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.col("pct_change") - F.col(prediction_column)) ** 2))
