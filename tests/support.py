"""Helpers shared by the tests: running DuckDB SQL, comparing tables and building small inputs."""

import datetime
import importlib.util
import json
import math
import os
import shutil
from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fareloom.sources.inputs import SCHEMAS
from fareloom.sources.literals import create_literal_table


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sql_of(query: Callable) -> str | None:
    """Return a named query's reference SQL from its companion ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for got, wanted in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert got == wanted or all(
            map(_close, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


_PARSERS = {
    DateType: day,
    TimestampNTZType: datetime.datetime.fromisoformat,
    DecimalType: Decimal,
}

_DEFAULT_ROUTE = {"origin": "LHR", "destination": "CDG"}
_DEFAULT_TICKET = {
    **_DEFAULT_ROUTE,
    "departure_date": "2024-07-10",
    "booking_date": "2024-06-25",
    "fare_class": "Economy",
    "price": 100,
}
_DEFAULT_FILE_METADATA = {
    "route_label": "LHR-CDG",
    "folder_year": 2024,
    "folder_month": 7,
    "fetched_at": "2025-01-01",
}
_DEFAULT_ROWS = {
    "fare_observations": {**_DEFAULT_TICKET, "received_at": "2024-06-25 12:00"},
    "deal_requests": {**_DEFAULT_TICKET, "submitted_at": "2024-06-25 12:00"},
    "fare_quotes": {
        **_DEFAULT_ROUTE,
        "departure_date": "2024-07-10",
        "currency_code": "EUR",
        "one_way": True,
        "economy": 50,
        "premium_economy": 150,
        "business": 250,
        "first_class": 400,
        "fetched_at": "2025-01-01",
    },
    "bronze_lines": _DEFAULT_FILE_METADATA,
    "nested_responses": _DEFAULT_FILE_METADATA,
    "watched_routes": {
        **_DEFAULT_ROUTE,
        "start_date": "2024-07-10",
        "end_date": "2024-07-10",
    },
    "api_calls": {
        **_DEFAULT_ROUTE,
        "departure_date": "2024-07-10",
        "page_no": 1,
        "attempt_no": 1,
        "called_at": "2025-01-01",
        "http_status": 200,
        "has_next": False,
        "payload": '{"data":[]}',
    },
    "holiday_rules": {"country_code": "GB", "holiday_name": "Feast"},
}


def make_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build an input table from defaults and per-row overrides. IDs start at 1; dates and decimals may be strings."""
    schema = StructType.fromDDL(SCHEMAS[table_name])

    def parse_field(field: StructField, row: dict):
        raw_value = row.get(field.name)
        parser = _PARSERS.get(type(field.dataType))
        return parser(str(raw_value)) if parser and raw_value is not None else raw_value

    rows_with_defaults = (
        {schema[0].name: row_id, **_DEFAULT_ROWS.get(table_name, {}), **row}
        for row_id, row in enumerate(rows, 1)
    )
    typed_rows = [
        {field.name: parse_field(field, row) for field in schema}
        for row in rows_with_defaults
    ]
    return create_literal_table(spark, schema, typed_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first, with dates and decimals as strings."""

    def normalize_value(value):
        return str(value) if isinstance(value, (datetime.date, Decimal)) else value

    rows = [
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def response(
    *dates: str,
    route: str = "LHR-CDG",
    amounts: tuple = ("55.10", "160.00", "240.50", "410.99"),
) -> str:
    """Build a mock JSON response from the price API, with one quote per date."""
    origin, destination = route.split("-")
    common_fields = {
        "currencyCode": "EUR",
        "oneWay": True,
        "origin": {"iataCode": origin},
        "destination": {"iataCode": destination},
    }
    metrics = [{"amount": amount} for amount in amounts]
    return json.dumps(
        {
            "data": [
                common_fields | {"departureDate": date, "priceMetrics": metrics}
                for date in dates
            ]
        }
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df._jdf.queryExecution().toRdd().count()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise Stop


def list_data_files(folder: str) -> set[Path]:
    """Return the data files visible to readers, relative to ``folder``. A rewritten file gets a new name."""
    files = (file.relative_to(folder) for file in Path(folder).rglob("part-*"))
    return {
        file for file in files if not any(part.startswith("_") for part in file.parts)
    }


def simulate_crash_before_commit(folder: str, files: set[Path] | None = None) -> None:
    """Move output files back under ``_temporary``, as if Spark crashed between task commit and job commit."""
    for file in files or list_data_files(folder):
        target = Path(
            folder, "_temporary/0/task_202501010000000000_0001_m_000000", file
        )
        target.parent.mkdir(parents=True, exist_ok=True)
        shutil.move(Path(folder, file), target)


def count_scanned_partitions(df: DataFrame) -> int:
    """Return the number of partition directories scanned. The plan must not contain a shuffle."""
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()
