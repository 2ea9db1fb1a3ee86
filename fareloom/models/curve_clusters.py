"""Cluster routes with similar pre-departure price curves so that they can share booking advice."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.dates import lead_days, month_start, nearest_horizon
from fareloom.models.features import SEED
from fareloom.operators.history import (
    get_dated_price_history,
    pooled_mean,
    aggregate_price_totals,
)
from fareloom.schema import HORIZONS, ROUTE, ROUTE_CLASS, ROUTE_CLASS_MONTH
from fareloom.session import run_concurrently
from fareloom.sources.scratch import materialize

log = logging.getLogger(__name__)

PROFILE = {horizon: f"change_{horizon}" for horizon in HORIZONS}
MAX_ITERATIONS = 300


def build_route_profiles(observations: DataFrame) -> DataFrame:
    """Compute the mean relative deviation from the monthly price per horizon, for routes observed at every horizon."""
    horizon = nearest_horizon(lead_days()).alias("horizon")
    totals = aggregate_price_totals(
        get_dated_price_history(observations),
        *ROUTE_CLASS,
        month_start().alias("month_start"),
        horizon,
    )
    ratios = totals.withColumn(
        "ratio_total", F.col("price_total") / pooled_mean(*ROUTE_CLASS_MONTH)
    )

    def sum_at_horizon(column: str, days: int):
        return F.sum(F.when(F.col("horizon") == days, F.col(column)))

    changes = (
        (
            sum_at_horizon("ratio_total", days) / sum_at_horizon("observations", days)
            - 1
        ).alias(name)
        for days, name in PROFILE.items()
    )
    return ratios.groupBy(*ROUTE).agg(*changes).filter(all_not_null(*PROFILE.values()))


def cluster_routes(
    observations: DataFrame, num_clusters: int = 3, starts: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each route's profile with its k-means ``cluster_id``.

    K-means can converge to a poor local optimum, such as one that gives a single outlier its own cluster,
    so several initializations run concurrently and the model with the lowest training cost is selected.
    Logs a warning if that model has not converged within ``MAX_ITERATIONS``.
    """
    profiles = materialize(build_route_profiles(observations))
    if profiles.drop(*ROUTE).distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*PROFILE.values()))
    )
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + seed_offset,
            tol=0.0,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        for seed_offset in range(starts)
    )
    models = run_concurrently(
        observations.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the route clusters have not settled after %d iterations; routes may still move",
            MAX_ITERATIONS,
        )
    return best_model.transform(points).drop("features")
