"""Market fare index that separates each route's price level from market-wide monthly price changes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import month_start
from fareloom.functions.money import mean_from_sum
from fareloom.operators.history import aggregate_price_totals, get_price_history
from fareloom.schema import ROUTE_CLASS
from fareloom.sources.scratch import materialize

# The fit has converged when a step would change every monthly index by less than this fraction.
TOLERANCE = 1e-7
MAX_ITERATIONS = 1000
MAX_LOG_STEP = 2.0
COUPLED_MONTHS = 600
SERIES_PER_BLOCK = 1000


class MonthlyTotals(NamedTuple):
    """Fitted (``expected``) and observed (``real``) price totals per month.

    ``curvature`` is the Jacobian of the fitted totals with respect to the log indexes, restricted
    to the months with the most observations.
    """

    expected: np.ndarray
    real: np.ndarray
    curvature: np.ndarray


def fit_fare_index(
    observations: DataFrame, coupled_months: int = COUPLED_MONTHS
) -> DataFrame:
    """Fit ``expected_price`` per route, class and month as a route level times a monthly index.

    Fitted and observed price totals match for every route and class and for every month. Levels
    have a closed form given the indexes, so Newton's method solves for the indexes only. Each
    iteration is one narrow pass over the routes, and it converges in a few iterations where
    alternating between levels and indexes can take thousands. Only the ``coupled_months`` months
    with the most observations are solved jointly, so outlier dates cannot inflate the linear
    system. The remaining months are rescaled independently in each iteration.
    """
    cells = aggregate_price_totals(
        get_price_history(observations),
        *ROUTE_CLASS,
        month_start().alias("month_start"),
    )
    month_no = (F.year("month_start") * 12 + F.month("month_start")).alias("month_no")
    monthly_cells = F.collect_list(
        F.struct(month_no, "month_start", "observations", "price_total")
    )
    series = materialize(cells.groupBy(*ROUTE_CLASS).agg(monthly_cells.alias("cells")))
    month_counts = (
        series.select(F.inline("cells"))
        .groupBy("month_no")
        .sum("observations")
        .collect()
    )
    months = np.array(
        [month for month, _ in sorted(month_counts, key=lambda row: (-row[1], row[0]))]
        or [0]
    )

    indexes = np.zeros(np.ptp(months) + 1)
    indexes[months - months.min()] = np.exp(
        _solve_log_indexes(series, months, min(coupled_months, len(months)))
    )
    index_array = F.lit(indexes)

    def get_month_index(month: Column) -> Column:
        return F.get(index_array, month - int(months.min()))

    weights = F.transform(
        "cells", lambda cell: cell["observations"] * get_month_index(cell["month_no"])
    )
    series_with_level = series.withColumn(
        "level", _array_sum(F.col("cells.price_total")) / _array_sum(weights)
    )
    return series_with_level.select(*ROUTE_CLASS, "level", F.inline("cells")).select(
        *ROUTE_CLASS,
        "month_start",
        "observations",
        mean_from_sum(F.col("price_total"), F.col("observations")).alias("avg_price"),
        (F.col("level") * get_month_index(F.col("month_no"))).alias("expected_price"),
    )


def _solve_log_indexes(
    series: DataFrame, months: np.ndarray, num_coupled: int
) -> np.ndarray:
    log_indexes = np.zeros(len(months))
    if len(months) < 2:
        return log_indexes
    totals = _compute_monthly_totals(series, months, num_coupled, log_indexes)
    damping = 1.0
    for _ in range(MAX_ITERATIONS):
        step = _step(totals)
        max_abs_step = np.abs(step).max()
        if max_abs_step < TOLERANCE:
            return log_indexes + step
        trial_log_indexes = log_indexes + step * damping * min(
            1.0, MAX_LOG_STEP / max_abs_step
        )
        trial_totals = _compute_monthly_totals(
            series, months, num_coupled, trial_log_indexes
        )
        # Backtracking line search: halve the step and retry if it overshoots too far.
        if (
            step @ (trial_totals.expected - trial_totals.real)
            < abs(step @ (totals.expected - totals.real)) / 2
        ):
            log_indexes = trial_log_indexes
            totals = trial_totals
            damping = 1.0
        else:
            damping /= 2
    raise ArithmeticError(f"the fare index did not settle in {MAX_ITERATIONS} steps")


def _step(totals: MonthlyTotals) -> np.ndarray:
    """Compute the log index update: a Newton step for coupled months and a rescaling for the rest.

    Uses least squares because the indexes of connected months are only identified up to a common
    factor. The system is scaled because monthly totals differ in magnitude.
    """
    expected, observed, curvature = totals
    num_coupled = len(curvature)
    scale = 1 / np.sqrt(expected[:num_coupled])
    eigenvalues, eigenvectors = np.linalg.eigh(curvature * np.outer(scale, scale))
    eigenvalues, eigenvectors = (
        eigenvalues[eigenvalues > 1e-12],
        eigenvectors[:, eigenvalues > 1e-12],
    )
    newton_step = scale * (
        eigenvectors
        @ ((observed - expected)[:num_coupled] * scale @ eigenvectors / eigenvalues)
    )
    return np.concatenate(
        [newton_step, np.log(observed[num_coupled:] / expected[num_coupled:])]
    )


def _compute_monthly_totals(
    series: DataFrame, months: np.ndarray, num_coupled: int, log_indexes: np.ndarray
) -> MonthlyTotals:
    """Compute monthly totals in one pass over the routes, pre-aggregating each partition before the shuffle."""
    num_months = len(months)
    indexes = np.exp(log_indexes)
    sort_order = np.argsort(months)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * num_months + num_coupled**2)
        for batch in batches:
            for start in range(0, batch.num_rows, SERIES_PER_BLOCK):
                block = batch.slice(start, SERIES_PER_BLOCK)
                month_numbers, counts, totals = (
                    column.flatten().to_numpy() for column in block.columns
                )
                route = np.repeat(
                    np.arange(block.num_rows), block.column(0).value_lengths()
                )
                month = sort_order[
                    np.searchsorted(months, month_numbers, sorter=sort_order)
                ]
                sums += _compute_block_sums(
                    route,
                    month,
                    counts * indexes[month],
                    totals,
                    num_months,
                    num_coupled,
                )
        nonzero_positions = np.flatnonzero(sums)
        yield pa.record_batch(
            {"position": nonzero_positions, "value": sums[nonzero_positions]}
        )

    totals = F.col("cells.price_total").cast("array<double>").alias("totals")
    partial_sums = series.select(
        "cells.month_no", "cells.observations", totals
    ).mapInArrow(sum_partition, "position bigint, value double")
    positions, values = partial_sums.groupBy("position").sum("value").toArrow().columns
    expected, observed, coupling = np.split(
        np.bincount(positions, values, 2 * num_months + num_coupled**2),
        [num_months, 2 * num_months],
    )
    return MonthlyTotals(
        expected,
        observed,
        np.diag(expected[:num_coupled]) - coupling.reshape(num_coupled, num_coupled),
    )


def _compute_block_sums(
    route: np.ndarray,
    month: np.ndarray,
    weights: np.ndarray,
    observed: np.ndarray,
    num_months: int,
    num_coupled: int,
) -> np.ndarray:
    """Return expected and observed monthly totals and the flattened month coupling matrix for a block of routes."""
    shares = weights / np.bincount(route, weights)[route]
    route_totals = np.bincount(route, observed)
    share_matrix = np.zeros((len(route_totals), num_coupled))
    is_coupled = month < num_coupled
    share_matrix[route[is_coupled], month[is_coupled]] = shares[is_coupled]
    coupling = (share_matrix.T * route_totals) @ share_matrix
    expected = shares * route_totals[route]
    return np.concatenate(
        [
            np.bincount(month, expected, num_months),
            np.bincount(month, observed, num_months),
            coupling.ravel(),
        ]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
