"""Multi-column predicates."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schema import FARE_CLASSES


def all_not_null(*col_names: str) -> Column:
    """Return true if all given columns are non-null. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_valid_fare_class() -> Column:
    return F.col("fare_class").isin(*FARE_CLASSES)


def first_matching_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )
