"""Route labels and normalization of manually entered codes."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareloom.schema import FARE_CLASSES, ROUTE

AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"


def route_label(columns: Sequence[str] = ROUTE) -> Column:
    """Format a route as ``AAA-BBB``."""
    return F.concat_ws("-", *columns)


def clean_airport_code(text: Column) -> Column:
    """Trim and uppercase an airport code; return null if the result is empty."""
    return F.nullif(_ascii_upper(F.trim(text)), F.lit(""))


def clean_fare_class(text: Column) -> Column:
    """Return the canonical fare class matching ``text``, ignoring spaces and case; null if none match."""
    normalized = _ascii_upper(F.translate(text, " ", ""))
    return F.coalesce(
        *(F.when(normalized == name.upper(), name) for name in FARE_CLASSES)
    )


def _ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only.

    ``upper`` expands the German sharp s (U+00DF) to 'SS', which would turn a misspelled 'Business' into a valid class.
    """
    return F.translate(text, ascii_lowercase, ascii_uppercase)
