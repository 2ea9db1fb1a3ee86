"""Strictly typed accessors for parsed JSON (VARIANT) values.

Spark's casts are lenient: they coerce the number 978 to a string and "true" to a boolean. These
functions return null unless the value has the requested JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_field(value: Column, field_name: str) -> Column:
    """Return a field by case-sensitive name; null if it is missing or ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{field_name}", "variant")


def is_missing(value: Column) -> Column:
    """Return true for SQL null or JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def as_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string. The cast to binary acts as a type check, since no other JSON type supports it."""
    return value.try_cast("binary").cast("string")


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_amount_text(value: Column) -> Column:
    """Return a JSON string unchanged, or a number written without an exponent as a string; null otherwise."""
    is_plain_number = F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL"
    )
    return F.coalesce(
        as_string(value), F.when(is_plain_number, value.try_cast("string"))
    )
