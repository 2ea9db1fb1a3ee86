"""A restartable job that builds all layers, and the end-to-end pipeline from ingestion to scoring."""

import datetime
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.jobs import gold, silver, training
from fareloom.jobs.ingest import PriceService, ingest_fares
from fareloom.jobs.lake import Lake
from fareloom.operators.joins import join_by_key, union_batches
from fareloom.schema import HISTORY_YEARS, ROUTE_CLASS
from fareloom.sources.exports import RouteExport
from fareloom.sources.lookups import Lookups
from fareloom.sources.route_folders import RouteFolders
from fareloom.sources.tables import RouteTable

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = "run_id string, layer string, table_name string, row_count bigint, finished_at timestamp"


def run_all_layers(
    lake: Lake,
    lookups: Lookups,
    routes: Sequence[str] | None = None,
    years: Sequence[int] = HISTORY_YEARS,
    route_folders: RouteFolders | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Process the given routes and years from bronze files through to the export, and return the run log.

    Every layer is idempotent, so an interrupted run can be rerun without losing or duplicating rows.
    Row counts are logged as each layer completes; passing the ``run_id`` of an interrupted
    run skips its completed layers.
    """
    run_id = run_id or uuid.uuid4().hex

    def cumulative() -> list[RouteTable]:
        silver.consolidate_bronze_files(lake, routes, years, route_folders)
        return [lake.cumulative, lake.quarantine]

    def verified() -> list[RouteTable]:
        silver.verify_cumulative(lake, routes)
        return [lake.verified]

    def enriched() -> list[RouteTable]:
        silver.build_enriched(lake, lookups, routes)
        return [lake.enriched]

    def star() -> list[RouteTable]:
        gold.build_gold(lake, lookups.airports, routes)
        return [lake.fact]

    def export() -> list[RouteExport]:
        # The fact table is keyed by each quote's airports, which can differ from its source route label.
        gold.export_fact(
            lake, changed=None if routes is None else lake.enriched.read(routes)
        )
        return [lake.export]

    completed = (
        _read_run_log(lake, run_id).agg(F.collect_set("layer")).first()[0]
        if lake.run_log.exists()
        else []
    )
    for layer in (cumulative, verified, enriched, star, export):
        if layer.__name__ in completed:
            log.info("run %s: the %s layer is already finished", run_id, layer.__name__)
        else:
            log.info("run %s: building the %s layer", run_id, layer.__name__)
            row_counts = union_batches(_count_rows(table, routes) for table in layer())
            audit_cols = {
                "run_id": F.lit(run_id),
                "layer": F.lit(layer.__name__),
                "finished_at": F.current_timestamp(),
            }
            lake.run_log.append(row_counts.withColumns(audit_cols))
    return _read_run_log(lake, run_id).orderBy("finished_at")


def run_end_to_end(
    lake: Lake,
    watches: DataFrame,
    service: PriceService,
    requests: DataFrame,
    as_of: datetime.date,
    lookups: Lookups,
    years: Sequence[int] = HISTORY_YEARS,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest the watched routes, build every layer, train on the fact table, and write a verdict for each request.

    ``history_rows`` is the number of training observations for the request's route and fare class. Models and
    verdicts are written as full versioned snapshots, so like the layers they can be rebuilt after an interruption.
    """
    ingest_fares(lake, watches, service)
    run_all_layers(lake, lookups, years=years, run_id=run_id)
    models = training.train_on_fact(lake.fact.read(), as_of, lake.models)
    history_counts = models.base_prices.groupBy(*ROUTE_CLASS).agg(
        F.sum("observations").alias("history_rows")
    )
    verdicts = training.score_requests(requests, lake.models, lookups)
    return lake.verdicts.write(
        join_by_key(verdicts, history_counts, ROUTE_CLASS).fillna(0, "history_rows")
    )


def _count_rows(
    table: RouteTable | RouteExport, routes: Sequence[str] | None
) -> DataFrame:
    table_name = table.path.rpartition("/")[2]
    return table.read(routes).agg(
        F.lit(table_name).alias("table_name"), F.count("*").alias("row_count")
    )


def _read_run_log(lake: Lake, run_id: str) -> DataFrame:
    return lake.run_log.read(RUN_LOG_SCHEMA).filter(F.col("run_id") == run_id)
