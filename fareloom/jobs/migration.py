"""Migrate route tables to another file format between loads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.jobs.lake import Lake
from fareloom.operators.responses import flatten_quotes
from fareloom.schema import FARES
from fareloom.session import run_concurrently
from fareloom.sources.tables import BucketedTable

RESPONSE_KEY = ("route_label", "response_id", "fetched_at")


def convert_tables(
    tables: Sequence[BucketedTable], old_format: str, new_format: str
) -> None:
    """Rewrite each table in the new format. Converted tables are skipped, so an interrupted migration can be rerun.

    Cutover happens only after the copy is validated against the original. Readers and subsequent loads
    pick up the new format automatically.
    """
    for table in tables:
        if table.layout().fmt not in (old_format, new_format):
            raise ValueError(
                f"{table.path} is stored as {table.layout().fmt}, not as {old_format}"
            )
    run_concurrently(
        tables[0].spark, (partial(table.rewrite, fmt=new_format) for table in tables)
    )


def load_responses(lake: Lake, responses: DataFrame) -> None:
    """Overwrite the nested responses' routes in the cumulative table, and append new quotes to the flat table."""
    writes = [
        lambda: lake.cumulative.replace_routes(responses),
        lambda: lake.flat.append_new(
            flatten_quotes(responses, RESPONSE_KEY), [*RESPONSE_KEY, "quote_no"]
        ),
    ]
    run_concurrently(lake.spark, writes)


def describe_response_tables(lake: Lake) -> DataFrame:
    """Return per-route control totals for the two tables written by ``load_responses``."""
    cumulative_quotes = flatten_quotes(
        lake.cumulative.read(), RESPONSE_KEY, keep_empty=True
    )
    is_first_in_response = F.coalesce("quote_no", F.lit(1)) == 1
    return _control_totals(cumulative_quotes, "cumulative", is_first_in_response).union(
        _control_totals(lake.flat.read(), "flat", F.lit(True))
    )


def _control_totals(
    quotes: DataFrame, table_name: str, is_stored_row: Column
) -> DataFrame:
    fare_sum = F.when(F.coalesce(*FARES).isNotNull(), sum(map(F.zeroifnull, FARES)))
    return quotes.groupBy(F.lit(table_name).alias("table_name"), "route_label").agg(
        F.count_if(is_stored_row).alias("stored_rows"),
        F.count("quote_no").alias("quotes"),
        F.sum(fare_sum).cast("decimal(24,2)").alias("fare_total"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
