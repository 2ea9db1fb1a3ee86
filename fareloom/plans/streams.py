"""Streaming jobs backfilled from historical data.

Each query replays its input in arrival order, stopping and resuming the job between batches, and
returns the job's final output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs.training import saved_forecaster
from fareloom.plans.forecasts import train_and_save_models
from fareloom.session import run_concurrently
from fareloom.sources.inputs import Inputs
from fareloom.sources.scratch import create_scratch_folder, scratch_folder
from fareloom.streaming import prices, quotes, requests
from fareloom.streaming.feeds import TableReplay, backfill
from fareloom.streaming.job import StreamJob


def stream_bronze_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming raw lines into flat quotes and quarantine malformed lines."""
    return _run_backfill(
        Inputs(spark, data_dir), quotes.flatten_arriving_lines, "bronze_lines"
    ).read("quotes")


def stream_enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming quotes and enrich them with holiday and airport names."""
    data = Inputs(spark, data_dir)
    job = _run_backfill(
        data,
        partial(quotes.enrich_arriving_quotes, lookups=data.lookups),
        "fare_quotes",
    )
    return job.read("enriched")


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each route's current validation status and the time of its first failure."""
    return _run_backfill(
        Inputs(spark, data_dir), quotes.track_route_quality, "fare_quotes"
    ).read("route_status")


def stream_latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price per trip. Older observations that arrive late never overwrite it."""
    job = _run_backfill(
        Inputs(spark, data_dir), prices.keep_price_board, "fare_observations"
    )
    return job.read("price_board").drop("received_at")


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a trip's price drops by at least 10%."""
    return _run_backfill(
        Inputs(spark, data_dir), prices.alert_on_price_drops, "fare_observations"
    ).read("alerts")


def stream_monthly_average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly mean prices incrementally, without reprocessing the history."""
    job = _run_backfill(
        Inputs(spark, data_dir), prices.keep_monthly_averages, "fare_observations"
    )
    return job.read("monthly_averages")


def stream_weekly_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price feed by booking week, origin and class, counting late rows separately."""
    return _run_backfill(
        Inputs(spark, data_dir), prices.summarise_weeks, "fare_observations"
    ).read("weeks")


def stream_cheaper_fare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the first cheaper offer for its trip within a week after submission."""
    job = _run_backfill(
        Inputs(spark, data_dir),
        requests.match_cheaper_offers,
        "deal_requests",
        "fare_observations",
    )
    return job.read("matches")


def stream_score_deal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming deal request using models saved before the stream starts."""
    data = Inputs(spark, data_dir)
    forecaster = saved_forecaster(train_and_save_models(data), data.lookups)
    job = _run_backfill(
        data,
        partial(requests.score_arriving_requests, forecaster=forecaster),
        "deal_requests",
    )
    return job.read("verdicts")


def _run_backfill(
    data: Inputs, job_factory: Callable[..., StreamJob], *tables: str
) -> StreamJob:
    with scratch_folder(data.spark) as scratch_dir:
        replays = run_concurrently(
            data.spark,
            (partial(TableReplay, data, name, scratch_dir / name) for name in tables),
        )
        job = job_factory(
            *(replay.stream for replay in replays),
            folder=create_scratch_folder(data.spark, "stream").path
        )
        return backfill(job, *replays)
