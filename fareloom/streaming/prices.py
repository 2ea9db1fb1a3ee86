"""Streaming jobs for price observations.

Their tables are partitioned by month, so a batch rewrites only the months that are still on sale and
leaves historical partitions untouched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import month_start
from fareloom.functions.money import mean_from_sum, mean_price
from fareloom.operators.history import is_dated_observation, is_valid_observation
from fareloom.operators.joins import join_by_key, semi_join_by_key
from fareloom.operators.ordered import distinct_with_preceding_max, last_per_key
from fareloom.schema import MONEY, ROUTE_CLASS_MONTH, TRIP
from fareloom.session import run_concurrently
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.sources.tables import MonthPartitionedTable
from fareloom.streaming.job import (
    ARRIVAL_DAY,
    StreamJob,
    merge_batch_idempotently,
    deduplicate_batch,
)

ARRIVAL_ORDER = ("received_at", "observation_id")
RECENCY_ORDER = ("booking_date", *ARRIVAL_ORDER)
WEEKLY_KEY = ("week_start", "origin", "fare_class")


def keep_price_board(observations: DataFrame, folder: str) -> StreamJob:
    """Maintain each trip's latest, lowest and highest price in ``price_board``.

    All three are min/max aggregates, so they stay correct with late data, duplicates and batch retries.
    """
    job = StreamJob(observations.sparkSession, folder)
    price_table = job.date_table("price_board", "departure_date")
    return job.each_batch(
        "price_board",
        _select_offers(observations),
        lambda batch, _: _upsert_latest_prices(price_table, batch),
    )


def alert_on_price_drops(
    observations: DataFrame, folder: str, drop_percent: int = 10
) -> StreamJob:
    """Append to ``alerts`` each price that is at least ``drop_percent`` percent below the trip's previous price.

    Rows are evaluated in ``received_at`` order. A row with an older booking date than a preceding row is
    stale and ignored, so the previous price comes from the latest row so far, in ``price_board`` or earlier
    in the batch. Alerts are written before ``price_board`` is updated, so a failure in between loses no alerts.

    An out-of-order row can change existing alerts. The affected trip's alerts are then recomputed
    from ``offers``, so the output does not depend on batch boundaries.
    """
    job = StreamJob(observations.sparkSession, folder)
    offers, price_table, alerts = (
        job.date_table(name, "departure_date")
        for name in ("offers", "price_board", "alerts")
    )

    def append_alerts(
        batch: DataFrame, latest_prices: DataFrame, scratch: StoragePath
    ) -> None:
        price_drops = _detect_price_drops(
            batch.union(latest_prices.select(batch.columns)), drop_percent, scratch
        )
        alerts.append_new(materialize(price_drops, scratch), [*TRIP, "observation_id"])

    def process_batch(batch: DataFrame, _: int) -> None:
        latest_prices = (
            price_table.read_candidates(batch)
            if price_table.exists()
            else batch.limit(0)
        )
        with scratch_folder(job.spark) as scratch:
            steps = [
                lambda: materialize(
                    _find_out_of_order_trips(batch, latest_prices), scratch
                ),
                lambda: offers.append(batch),
                lambda: append_alerts(batch, latest_prices, scratch),
            ]
            out_of_order_trips, *_ = run_concurrently(job.spark, steps)
            if not out_of_order_trips.isEmpty():
                history = semi_join_by_key(
                    offers.read_candidates(out_of_order_trips), out_of_order_trips, TRIP
                )
                alerts.upsert(
                    _detect_price_drops(history, drop_percent, scratch),
                    TRIP,
                    scope=out_of_order_trips,
                )
        _upsert_latest_prices(price_table, batch)

    return job.each_batch("alerts", _select_offers(observations), process_batch)


def keep_monthly_averages(observations: DataFrame, folder: str) -> StreamJob:
    """Maintain the mean price per route, class and month in ``monthly_averages``, deduplicated by observation ID.

    Each batch writes its new observations to ``counted`` before adding them to the totals,
    so a batch retried after a failure aggregates the same rows.
    """
    job = StreamJob(observations.sparkSession, folder)
    history = job.date_table("counted", ARRIVAL_DAY)
    averages = job.date_table("monthly_averages", "month_start")

    def update_averages(batch: DataFrame, batch_id: int) -> None:
        history.append(
            deduplicate_batch(batch, history, "observation_id").withColumn(
                "batch_id", F.lit(batch_id)
            )
        )
        new_df = history.read_days_of(batch).filter(F.col("batch_id") == batch_id)
        totals = _aggregate_monthly_totals(
            new_df.withColumns(
                {"observations": F.lit(1), "price_total": F.col("price")}
            )
        )
        merge_batch_idempotently(
            averages, totals, ROUTE_CLASS_MONTH, batch_id, _aggregate_monthly_totals
        )

    valid_observations = observations.filter(is_valid_observation()).withColumns(
        {"month_start": month_start(), ARRIVAL_DAY: F.to_date("received_at")}
    )
    columns = ["observation_id", *ROUTE_CLASS_MONTH, "price", ARRIVAL_DAY]
    return job.each_batch(
        "monthly_averages", valid_observations.select(columns), update_averages
    )


def summarise_weeks(
    observations: DataFrame, folder: str, grace_days: int = 7
) -> StreamJob:
    """Aggregate by booking week into ``weeks`` and write rows received after the grace period to ``late_rows``.

    Lateness is based on each row's own ``received_at``. A watermark would make it depend on other
    rows in the stream and would drop late rows without counting them.
    """
    week_start = F.trunc("booking_date", "week")
    is_late = F.datediff(F.to_date("received_at"), week_start) >= 7 + grace_days
    offers = _select_offers(observations).withColumn("week_start", week_start)
    weekly_stats = (
        offers.withColumn("on_time_price", F.when(~is_late, F.col("price")))
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.count("on_time_price").alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.min("on_time_price").alias("min_price"),
            mean_price("on_time_price").alias("avg_price"),
        )
    )
    job = StreamJob(observations.sparkSession, folder)
    return job.upsert("weeks", weekly_stats, WEEKLY_KEY, "week_start").append(
        "late_rows", offers.filter(is_late)
    )


def _select_offers(observations: DataFrame) -> DataFrame:
    return observations.filter(is_dated_observation()).select(
        *TRIP, "observation_id", "booking_date", "price", "received_at"
    )


def _aggregate_monthly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*ROUTE_CLASS_MONTH).agg(
        F.sum("observations").alias("observations"),
        F.sum("price_total").cast("decimal(22,2)").alias("price_total"),
        mean_from_sum(F.sum("price_total"), F.sum("observations")).alias("avg_price"),
        F.max("batch_id").alias("batch_id"),
    )


def _find_out_of_order_trips(batch: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Return the trips with a batch row that was received before their latest stored price."""
    latest_arrivals = latest_prices.select(
        *TRIP, F.struct(*ARRIVAL_ORDER).alias("posted")
    )
    return (
        join_by_key(batch, latest_arrivals, TRIP, "inner")
        .filter(F.struct(*ARRIVAL_ORDER) < F.col("posted"))
        .select(*TRIP)
        .distinct()
    )


def _detect_price_drops(
    offers: DataFrame, drop_percent: int, scratch: StoragePath
) -> DataFrame:
    """Return offers that supersede their trip's latest prior offer and are at least ``drop_percent`` percent cheaper."""
    trip_offers = offers.select(*TRIP, F.struct(*RECENCY_ORDER, "price").alias("offer"))
    order_by = [f"offer.{name}" for name in ARRIVAL_ORDER]
    price = F.col("offer.price")
    previous_price = F.col("previous.price")
    return (
        distinct_with_preceding_max(
            trip_offers, TRIP, order_by, "offer", "previous", scratch
        )
        .filter(
            (F.col("offer") > F.col("previous"))
            & (price * 100 <= previous_price * (100 - drop_percent))
        )
        .select(
            "offer.observation_id",
            *TRIP,
            "offer.booking_date",
            price,
            previous_price.alias("previous_price"),
            (previous_price - price).cast(MONEY).alias("price_drop"),
        )
    )


def _upsert_latest_prices(
    price_table: MonthPartitionedTable, offers: DataFrame
) -> None:
    def aggregate_by_trip(df: DataFrame) -> DataFrame:
        price_bounds = F.min("lowest_price").alias("lowest_price"), F.max(
            "highest_price"
        ).alias("highest_price")
        return last_per_key(df, TRIP, RECENCY_ORDER, *price_bounds)

    updates = aggregate_by_trip(
        offers.withColumns(
            {"lowest_price": F.col("price"), "highest_price": F.col("price")}
        )
    )
    price_table.merge(
        updates,
        lambda existing, incoming: aggregate_by_trip(existing.unionByName(incoming)),
    )
