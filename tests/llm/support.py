"""Small test corpora and shared helpers. All text is synthetic."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.sources.literals import create_literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "id",
        "hash",
        "count",
        "score",
        "predicted",
        "lang_pred",
        "fingerprint",
        "component_id",
        "N_WORDS",
        "kept",
    ),
    *(
        "contaminated",
        "pseudonyms",
        "length",
        "offset",
        "digest",
        "removed",
        "page",
        "label",
        "quality",
        "odd.name",
    ),
    *(
        "_id",
        "_hash",
        "_lookup__hash",
        "_record",
        "_overlap",
        "_digest",
        "_host",
        "_language",
        "_new_text",
    ),
]


def prose(seed: int, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate text from random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul no break 漢字 😀 \x00 \x1c é",
    "la " * 400,
    "x" * 20_000,
    prose(0, 30_000),
]
EDGE_CASE_ROWS = [
    *({"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[{"doc_id": 1100, "text": prose(1, 80)}] * 3,
    {"doc_id": 1100, "text": prose(2, 80)},
    {
        "doc_id": None,
        "text": prose(3, 80),
        "lang": None,
        "source": None,
        "n_chars": None,
    },
    {"doc_id": None, "text": None, "lang": None, "source": None, "n_chars": None},
]


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. Default IDs start at 1."""
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = (
        {
            "doc_id": doc_id,
            "lang": "en",
            "source": "a.example",
            "n_chars": len(row["text"] or ""),
        }
        | row
        for doc_id, row in enumerate(overrides, 1)
    )
    return create_literal_table(spark, DOCUMENTS_SCHEMA, records).coalesce(2)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_table(
        spark, schema, (dict(zip(column_names, row)) for row in rows)
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def assert_only_columns_replaced(rows: list, *replaced_columns: str) -> None:
    """Assert that every conflicting column not in `replaced_columns` keeps its input value."""
    assert all(
        row[name] == "theirs"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced_columns
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_duckdb_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
