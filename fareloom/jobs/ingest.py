"""Ingest raw price responses for watched routes into the bronze layer."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.jobs.lake import Lake
from fareloom.operators.joins import join_by_key, anti_join_by_key
from fareloom.operators.paging import (
    as_bronze_lines,
    select_pages_to_land,
    build_request_grid,
    resolve_request_outcomes,
)
from fareloom.schema import ROUTE_DATE
from fareloom.sources.bronze import land_new_lines
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize, scratch_folder

# Maps requests to response pages. Use ``create_live_fetcher`` for a live API or ``recorded_pages`` to replay a log.
PriceService = Callable[[DataFrame], DataFrame]

REQUESTS_PER_BATCH = 250_000


def ingest_fares(
    lake: Lake,
    watches: DataFrame,
    service: PriceService,
    slice_requests: int = REQUESTS_PER_BATCH,
) -> DataFrame:
    """Fetch fares for every watched route and date, land the complete responses, and return the request log.

    Each request lands all of its pages or none; failures are logged without affecting other requests.
    Requests are fetched, landed and logged in batches of about ``slice_requests``, and those already
    logged as complete are skipped. An interruption therefore wastes at most one batch of API calls,
    and pages that have already landed are not duplicated.
    """
    requests = build_request_grid(watches)
    if lake.request_log.exists():
        logged_requests = lake.request_log.read_candidates(requests)
        requests = anti_join_by_key(
            requests, logged_requests.filter(F.col("status") == "complete"), ROUTE_DATE
        )
    with scratch_folder(lake.spark) as scratch_dir:
        for batch in _split_requests(
            materialize(requests, scratch_dir), slice_requests, scratch_dir
        ):
            _ingest_batch(lake, batch, service)
    return lake.request_log.read()


def _split_requests(
    requests: DataFrame, batch_size: int, scratch_dir: StoragePath
) -> list[DataFrame]:
    """Split requests into batches ordered by departure date, so each batch touches few month partitions.

    When a date spans several batches, its requests are distributed by hash.
    """
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches <= 1:
        return [requests]
    start_offset = F.sum("count").over(Window.orderBy("departure_date")) - F.col(
        "count"
    )
    date_offsets = (
        requests.groupBy("departure_date").count().withColumn("before", start_offset)
    )
    batch_id = F.floor(
        (F.col("before") + F.pmod(F.xxhash64(*ROUTE_DATE), F.col("count"))) / batch_size
    ).alias("slice")
    batched_df = join_by_key(requests, date_offsets, ["departure_date"]).select(
        *ROUTE_DATE, batch_id
    )
    materialized_df = materialize(batched_df.orderBy("slice"), scratch_dir)
    return [
        materialized_df.filter(F.col("slice") == i).drop("slice")
        for i in range(num_batches)
    ]


def _ingest_batch(lake: Lake, requests: DataFrame, service: PriceService) -> None:
    with scratch_folder(lake.spark) as scratch_dir:
        pages = materialize(service(requests), scratch_dir)
        outcomes = materialize(resolve_request_outcomes(requests, pages), scratch_dir)
        pages_to_land = select_pages_to_land(pages, outcomes)
        land_new_lines(as_bronze_lines(pages_to_land), lake.bronze)
        metrics = pages_to_land.groupBy(*ROUTE_DATE).agg(
            F.count("*").cast("int").alias("landed_lines"),
            F.sum(F.octet_length("payload")).alias("landed_bytes"),
        )
        lake.request_log.upsert(
            outcomes.join(metrics, list(ROUTE_DATE), "left").fillna(0),
            ROUTE_DATE,
            requests,
        )
