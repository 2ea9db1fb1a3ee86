"""One random forest per fare class, predicting a price's deviation from its monthly average.

The four features have low cardinality, so the history is pre-aggregated into *cells*: one row per
feature combination, with its row count and mean label. A squared-error split depends only on
counts and label sums, so a tree trained on weighted cells picks the same splits as on the raw rows.
The history is scanned once, and training cost is bounded by the number of calendar feature
combinations rather than the data volume. Each tree's bootstrap sample is drawn over cells.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fareloom.models.features import FEATURES, SEED, compute_feature_statistics
from fareloom.models.mllib import Forest, ForestRegressor, load_pipeline
from fareloom.schema import FARE_CLASSES
from fareloom.session import run_concurrently
from fareloom.sources.tables import VersionedFolder

# Bootstrap samples depend on partitioning, so derive it from the data alone for reproducibility across clusters.
CELLS_PER_TASK = 8000
CELL_KEY = ("fare_class", *FEATURES)
BASE_PRICES = "base_prices"


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    seed: int = SEED


@dataclass(frozen=True)
class FareModels:
    """Fitted pipelines (imputation, scaling, forest), one per fare class that had training rows.

    ``base_prices`` are computed from the same history. They are saved with the pipelines so that
    scoring never has to read the history.
    """

    pipelines: Mapping[str, PipelineModel]
    base_prices: DataFrame | None = None

    def forest(self, fare_class: str) -> Forest:
        return self.pipelines[fare_class].stages[-1]

    def predict(
        self, df: DataFrame, output_column: str = "predicted_change"
    ) -> DataFrame:
        """Add the prediction from each row's fare class model, or null if the class has no model.

        The pipelines are chained into one conditional column, so the input is read once, nothing
        is shuffled, and each row is evaluated only by the forest for its class.
        """
        input_columns = df.columns
        df = df.withColumn(output_column, F.lit(None).cast("double"))
        for fare_class, pipeline in self.pipelines.items():
            prediction = F.when(
                F.col("fare_class") == fare_class, F.col("_prediction")
            ).otherwise(F.col(output_column))
            df = pipeline.transform(df).select(
                *input_columns, prediction.alias(output_column)
            )
        return df

    def predict_or_zero(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_change``, defaulting to 0 (the average price) for classes without a model."""
        return self.predict(df).fillna(0.0, "predicted_change")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models as a new version in ``folder``, with one subdirectory per fare class."""
        with VersionedFolder(spark, folder).new() as version:
            write_tasks = [
                partial(model.save, (version / name).path)
                for name, model in self.pipelines.items()
            ]
            if self.base_prices is not None:
                write_tasks.append(
                    partial(
                        self.base_prices.write.parquet, (version / BASE_PRICES).path
                    )
                )
            run_concurrently(spark, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FareModels:
        """Load the latest fully written version."""
        version = VersionedFolder(spark, folder).latest()
        if version is None:
            raise FileNotFoundError(f"no saved models in {folder}")
        fare_classes = [name for name in FARE_CLASSES if (version / name).exists()]
        pipelines = run_concurrently(
            spark,
            (
                partial(load_pipeline, spark, (version / name).path)
                for name in fare_classes
            ),
        )
        prices_dir = version / BASE_PRICES
        return cls(
            dict(zip(fare_classes, pipelines)),
            spark.read.parquet(prices_dir.path) if prices_dir.exists() else None,
        )


def label_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count (``rows``) and label sum (``label_total``).

    Labels are summed as decimals, so neither the cells nor the fitted forests depend on row order.
    """
    return [
        F.count("*").alias("rows"),
        F.sum(F.col("pct_change").cast("decimal(22,9)")).alias("label_total"),
    ]


def aggregate_training_cells(labelled: DataFrame, *extra_columns: str) -> DataFrame:
    """Group labelled rows by fare class, features and ``extra_columns``, and compute ``label_aggregates``."""
    return labelled.groupBy(*CELL_KEY, *extra_columns).agg(*label_aggregates())


def fit_forests(
    cells: DataFrame, candidates: Sequence[ForestSettings] = (ForestSettings(),)
) -> list[FareModels]:
    """Concurrently fit a forest for every combination of fare class and candidate settings.

    ``cells`` is read once per forest, so it should be materialized.
    """
    spark = cells.sparkSession
    valid_cells = cells.filter(F.col("fare_class").isin(*FARE_CLASSES))
    class_statistics = sorted(compute_feature_statistics(valid_cells).collect())
    fit_tasks = [
        partial(_fit_class_pipeline, cells, statistics, settings)
        for settings in candidates
        for statistics in class_statistics
    ]
    pipelines = iter(run_concurrently(spark, fit_tasks))
    return [
        FareModels(
            {statistics.fare_class: next(pipelines) for statistics in class_statistics}
        )
        for _ in candidates
    ]


def _fit_class_pipeline(
    cells: DataFrame, statistics: Row, settings: ForestSettings
) -> PipelineModel:
    preprocessing_stages = _build_preprocessing_stages(statistics)
    weighted_cells = (
        cells.filter(F.col("fare_class") == statistics.fare_class)
        .repartition(math.ceil(statistics.cells / CELLS_PER_TASK), *FEATURES)
        .groupBy(*FEATURES)
        .agg(
            F.sum("rows").alias("weight"),
            (F.sum("label_total").cast("double") / F.sum("rows")).alias("label"),
        )
        .sortWithinPartitions(*FEATURES)
    )
    forest = ForestRegressor(
        featuresCol="_features",
        predictionCol="_prediction",
        weightCol="weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    return PipelineModel(
        [
            *preprocessing_stages,
            forest.fit(PipelineModel(preprocessing_stages).transform(weighted_cells)),
        ]
    )


def _build_preprocessing_stages(statistics: Row) -> list:
    """Build the imputation, scaling and vector assembly stages that are saved with the forest.

    MLlib's imputer and scaler do not support weights, so the statistics are inlined in a SQL stage.
    A feature that is always null in the training data is set to 0.
    """
    scaled_exprs = {}
    for name in FEATURES:
        mean = statistics[f"mean_{name}"]
        scale = statistics[f"scale_{name}"]
        scaled_exprs[f"_scaled_{name}"] = (
            "0D"
            if mean is None
            else f"(coalesce({name}, {mean!r}D) - {mean!r}D) / {scale!r}D"
        )
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in scaled_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(scaled_exprs), outputCol="_features"),
    ]
