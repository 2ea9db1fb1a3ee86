"""Registry of the named queries that the CLI can list and run."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans import (
    bronze,
    features,
    forecasts,
    holidays,
    loads,
    prices,
    quality,
    silver,
    streams,
    tickets,
    warehouse,
)

MODULES = (
    bronze,
    silver,
    quality,
    loads,
    holidays,
    warehouse,
    prices,
    tickets,
    features,
    forecasts,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the plan functions whose first two parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
