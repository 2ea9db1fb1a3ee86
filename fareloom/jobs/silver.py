"""Silver layer: build the cumulative, verified and enriched tables from raw lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.functions.dates import month_start
from fareloom.jobs.lake import Lake
from fareloom.operators.holidays import enrich_holidays
from fareloom.operators.joins import (
    find_mismatched_keys,
    find_missing_rows,
    union_batches,
    semi_join_by_key,
)
from fareloom.operators.quality import validate_routes, filter_passed_routes
from fareloom.operators.responses import (
    flatten_quotes,
    parse_lines,
    quote_count,
    reprice_fares,
)
from fareloom.schema import HISTORY_YEARS, QUOTE_FIELDS, ROUTE_LABEL
from fareloom.session import run_concurrently
from fareloom.sources.bronze import LINE_KEY, read_lines, with_default_file_metadata
from fareloom.sources.literals import create_literal_table
from fareloom.sources.lookups import Lookups
from fareloom.sources.route_folders import RouteFolders
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.sources.tables import (
    RouteTable,
    AppendOnlyTable,
    read_table,
    get_route_columns,
)

log = logging.getLogger(__name__)


def store_responses(
    lake: Lake,
    lines: DataFrame,
    require_data: bool = False,
    loaded: DataFrame | None = None,
) -> None:
    """Parse raw lines once, write valid ones to the cumulative table, and quarantine the rest with their raw text.

    A line is valid if it is a single well-formed JSON object. With ``require_data``, it must also have
    a data array. The history of every route in ``loaded`` (by default, in ``lines``) is overwritten with
    its valid lines, even if there are none.
    """
    is_valid = F.isnull("reason") if require_data else F.col("is_response")
    with scratch_folder(lake.spark) as scratch:
        validated = parse_lines(with_default_file_metadata(lines)).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        parsed = materialize(validated, scratch)
        responses = parsed.filter(is_valid).select(*LINE_KEY, "quote_list", "file")
        rejects = parsed.filter(~is_valid).select(
            *LINE_KEY, "reason", "payload", "file"
        )
        writes = [
            lambda: lake.cumulative.replace_routes(
                responses, parsed if loaded is None else loaded
            ),
            lambda: lake.quarantine.append_new(rejects, LINE_KEY),
        ]
        run_concurrently(lake.spark, writes)


def consolidate_bronze_files(
    lake: Lake,
    routes: Sequence[str] | None = None,
    years: Sequence[int] = HISTORY_YEARS,
    route_folders: RouteFolders | None = None,
) -> None:
    """Merge the monthly bronze files of the given routes and years into their cumulative history.

    ``route_folders`` specifies externally landed files to load instead of the lake's bronze files.
    Each external file is recorded in the file log, with a reason if it was not loaded.
    """
    if route_folders is None:
        store_responses(lake, read_lines(lake.spark, lake.bronze, routes, years))
        return
    with scratch_folder(lake.spark) as scratch:
        files, lines = route_folders.read(lake.spark, routes, years, scratch)
        files = materialize(files, scratch)
        store_responses(lake, lines, loaded=files.filter(F.col("status") == "loaded"))
        lake.file_log.upsert(files, [*ROUTE_LABEL, "file"])


def reconcile_file_log(lake: Lake) -> DataFrame:
    """Return the file log with per-file counts of responses, skipped lines and quotes from the stored tables."""
    count_columns = ["responses", "skipped_lines", "quotes"]
    valid_counts = lake.cumulative.read().select(
        "file", F.lit(1), F.lit(0), quote_count()
    )
    line_counts = valid_counts.union(
        lake.quarantine.read().select("file", F.lit(0), F.lit(1), F.lit(0))
    ).toDF("file", *count_columns)
    totals = line_counts.groupBy("file").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return lake.file_log.read().join(totals, "file", "left").fillna(0, count_columns)


def verify_quotes(
    lake: Lake, quotes: DataFrame, read_from: RouteTable | None = None
) -> None:
    """Validate each route's batch, record the results, and append passing batches to the verified table.

    Existing route dates are left unchanged, so reruns are idempotent. The quotes are materialized
    once, so the rows written are exactly the rows validated. Passing their source table as
    ``read_from`` avoids a shuffle on the initial load.
    """
    route_columns = get_route_columns(quotes.columns)
    with scratch_folder(lake.spark) as scratch:
        quotes = materialize(quotes, scratch)
        validation_results = materialize(
            validate_routes(quotes, route_columns), scratch
        )
        lake.gate_report.replace_routes(validation_results)
        valid_quotes = filter_passed_routes(quotes, validation_results, route_columns)
        if lake.verified.exists():
            lake.verified.append_new(valid_quotes, [*route_columns, "departure_date"])
        else:
            lake.verified.create(valid_quotes, like=read_from)


def prepare_quotes_for_verification(
    responses: DataFrame, reprice_seed: int | None = None
) -> DataFrame:
    """Flatten nested responses into quotes with their route label. With ``reprice_seed``, use synthetic fares."""
    quotes = flatten_quotes(responses, ROUTE_LABEL).select(*ROUTE_LABEL, *QUOTE_FIELDS)
    return (
        quotes
        if reprice_seed is None
        else reprice_fares(quotes, [*ROUTE_LABEL, "departure_date"], reprice_seed)
    )


def verify_cumulative(
    lake: Lake, routes: Sequence[str] | None = None, reprice_seed: int | None = None
) -> None:
    """Validate the given routes in the cumulative table and load those that pass into the verified table."""
    verify_quotes(
        lake,
        prepare_quotes_for_verification(lake.cumulative.read(routes), reprice_seed),
        read_from=lake.cumulative,
    )


def build_verified(
    lake: Lake,
    routes: Sequence[str] | None = None,
    years: Sequence[int] = HISTORY_YEARS,
    route_folders: RouteFolders | None = None,
    reprice_seed: int | None = None,
) -> None:
    """Build the verified table from the bronze files of the given routes and years."""
    consolidate_bronze_files(lake, routes, years, route_folders)
    verify_cumulative(lake, routes, reprice_seed)


def build_enriched(
    lake: Lake,
    lookups: Lookups,
    routes: Sequence[str] | None = None,
    source: str | None = None,
) -> None:
    """Add holidays to the verified rows missing from the enriched table, and append them.

    Aggregates identify the route months that changed. Only their rows are compared, taking duplicate
    counts into account, so duplicates are preserved and reruns are idempotent. ``source`` specifies a
    table to enrich instead of the lake's verified table.
    """
    verified = RouteTable(lake.spark, source) if source else lake.verified
    source_df = read_table(lake.spark, verified.path, routes)
    if not lake.enriched.exists():
        lake.enriched.create(
            enrich_holidays(source_df, lookups),
            like=verified if verified.exists() else None,
        )
        return
    key = [*get_route_columns(source_df.columns), "_month"]
    source_and_target = [
        df.withColumn("_month", month_start())
        for df in (source_df, lake.enriched.read(routes))
    ]
    with scratch_folder(lake.spark) as scratch:
        changed_keys = materialize(
            find_mismatched_keys(*source_and_target, key), scratch
        )
        if not changed_keys.isEmpty():
            missing_df = find_missing_rows(
                *(
                    semi_join_by_key(df, changed_keys, key).drop("_month")
                    for df in source_and_target
                )
            )
            lake.enriched.append(enrich_holidays(missing_df, lookups))


def store_yearly_histories(lake: Lake, responses: DataFrame) -> None:
    """Write nested responses partitioned by ``folder_year``, overwriting only the years in the input."""
    writer = (
        responses.withColumn("year", F.col("folder_year"))
        .hint("rebalance", "year")
        .write.partitionBy("year")
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        lake.yearly_histories
    )


def union_yearly_tables(
    lake: Lake, years: Sequence[int], schema: StructType
) -> tuple[DataFrame, list[int]]:
    """Union the yearly tables by column name, and return the result and the years that have no table.

    If no table exists, the result is an empty DataFrame with the given schema.
    """
    tables = {
        year: AppendOnlyTable(lake.spark, f"{lake.yearly_histories}/year={year}")
        for year in years
    }
    missing_years = [year for year, table in tables.items() if not table.exists()]
    if missing_years:
        log.warning(
            "no cumulative table for %s; merging the other years", missing_years
        )
    yearly_dfs = [
        table.read() for year, table in tables.items() if year not in missing_years
    ]
    return (
        union_batches(yearly_dfs or [create_literal_table(lake.spark, schema)]),
        missing_years,
    )
