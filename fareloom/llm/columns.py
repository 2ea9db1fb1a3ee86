"""Helpers for adding result columns to a DataFrame while preserving its existing columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.joins import broadcast_if_small, join_by_key

NUM_FOLDS = 5
HASH_RANGE = 2**53


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def text_digest(column: str | Column) -> Column:
    """Return the 16-byte MD5 digest of the text, for use as a compact shuffle and join key."""
    return F.unhex(F.md5(text_or_empty(column)))


def temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_column(df: DataFrame, name: str, struct_expr: Column) -> DataFrame:
    """Add an expensive struct column through a generator, so it is not inlined into later filters and projections."""
    return df.withColumn(name, F.explode(F.array(struct_expr)))


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns."""
    name = temp_column_name(df, "record")
    return flatten_struct(with_struct_column(df, name, struct_expr), name)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored table, broadcasting it if its files are small and otherwise using a skew-aware shuffle join."""
    return join_by_key(df, broadcast_if_small(lookup_df), key, how)


def in_fold(id_column: str, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``NUM_FOLDS`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(id_column).cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def hash_uniform(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_RANGE)) / HASH_RANGE


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, deterministically and independently of partitioning.

    The input is first downsampled to about twice the limit, so the final sort does not grow with the input.
    """
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(hash_uniform(*df.columns) < fraction)
        .distinct()
        .orderBy(hash_uniform(*df.columns))
        .limit(limit)
    )
