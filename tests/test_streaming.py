"""Test streaming jobs with out-of-order data, redelivery and restarts. In-order runs are compared with SQL elsewhere."""

import random
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fareloom.operators import ordered
from fareloom.plans import streams_sql
from fareloom.sources.tables import BucketedTable
from fareloom.streaming import prices, quotes, requests
from fareloom.streaming.feeds import read_parquet_stream
from fareloom.streaming.job import StreamJob
from tests.support import (
    Stop,
    simulate_crash_before_commit,
    assert_same_rows,
    make_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one batch to each feed's input directory and rebuild the job to simulate a restart."""

    def write_batches_and_build_job(
        build_job: Callable[..., StreamJob], *batches: DataFrame
    ) -> StreamJob:
        streams = []
        for feed_index, batch_df in enumerate(batches):
            input_dir = str(tmp_path / f"inbox-{feed_index}")
            batch_df.write.mode("append").parquet(input_dir)
            streams.append(read_parquet_stream(spark, input_dir, batch_df.schema))
        return build_job(*streams, folder=str(tmp_path / "job"))

    return write_batches_and_build_job


@pytest.fixture
def drain_with_a_stop(monkeypatch):
    """Crash the job right after its first table write, then restart it so the micro-batch is replayed."""

    def crash_and_restart(
        job: StreamJob, crash_after: str = "merge", uncommitted: str | None = None
    ) -> StreamJob:
        original_write = getattr(BucketedTable, crash_after)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(BucketedTable, crash_after, write_and_crash)
            job.drain()
        if uncommitted:
            simulate_crash_before_commit(f"{job.folder}/{uncommitted}")
        job.drain()
        return job

    return crash_and_restart


def make_out_of_order_batches(df: DataFrame) -> list[DataFrame]:
    """Randomly split rows into two batches, ignoring event time and separating some duplicates."""
    return df.randomSplit([1.0, 1.0], seed=1)


def process_and_count_input_rows(job: StreamJob) -> int:
    """Process all available data and return the input row count. Spark recounts a batch's rows on every scan."""
    [query] = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return sum(progress.numInputRows for progress in query.recentProgress)


@pytest.mark.parametrize(
    ("define", "feed", "table", "sql"),
    [
        (
            quotes.track_route_quality,
            "fare_quotes",
            "route_status",
            streams_sql.STREAM_QUALITY_GATE,
        ),
        (
            prices.keep_price_board,
            "fare_observations",
            "price_board",
            streams_sql.STREAM_LATEST_FARES,
        ),
        (
            prices.keep_monthly_averages,
            "fare_observations",
            "monthly_averages",
            streams_sql.STREAM_MONTHLY_AVERAGE_FARE,
        ),
        (
            prices.summarise_weeks,
            "fare_observations",
            "weeks",
            streams_sql.STREAM_WEEKLY_FEED_WINDOWS,
        ),
    ],
    ids=["route_status", "price_board", "monthly_averages", "weeks"],
)
def test_out_of_order_and_replayed_batches_match_sql(
    awkward, deliver, drain_with_a_stop, define, feed, table, sql
):
    first_df, second_df = make_out_of_order_batches(awkward.table(feed))
    deliver(define, first_df).drain()
    job = drain_with_a_stop(deliver(define, second_df))
    assert_same_rows(job.read(table).drop("received_at"), run_sql(sql, awkward.folder))
    if table == "weeks":
        assert (
            job.read("late_rows").count()
            == job.read("weeks").groupBy().sum("late_rows").first()[0]
            > 0
        )


def test_alerts_handle_timestamp_ties_across_batches_and_redelivery(
    awkward, deliver, drain_with_a_stop
):
    cutoff = F.lit("2024-02-24 12:00").cast("timestamp_ntz")
    is_early = (F.col("received_at") < cutoff) | (
        (F.col("received_at") == cutoff) & (F.col("observation_id") < 700)
    )
    deliver(prices.alert_on_price_drops, awkward.observations.where(is_early)).drain()
    job = drain_with_a_stop(deliver(prices.alert_on_price_drops, awkward.observations))
    assert_same_rows(
        job.read("alerts"),
        run_sql(streams_sql.STREAM_PRICE_DROP_ALERTS, awkward.folder),
    )


def test_alerts_match_sql_when_batch_size_limit_causes_out_of_order_batches(
    spark, awkward, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    awkward.observations.repartition(3).write.parquet(input_dir)
    job = prices.alert_on_price_drops(
        read_parquet_stream(spark, input_dir, awkward.observations.schema, 1),
        str(tmp_path),
    )
    job.drain()
    assert len(list(tmp_path.glob("checkpoints/alerts/commits/[0-9]"))) == 3
    assert_same_rows(
        job.read("alerts"),
        run_sql(streams_sql.STREAM_PRICE_DROP_ALERTS, awkward.folder),
    )


@pytest.mark.parametrize(
    ("define", "feeds", "table", "sql"),
    [
        (
            prices.alert_on_price_drops,
            ["fare_observations"],
            "alerts",
            streams_sql.STREAM_PRICE_DROP_ALERTS,
        ),
        (
            requests.match_cheaper_offers,
            ["deal_requests", "fare_observations"],
            "matches",
            streams_sql.STREAM_CHEAPER_FARE_MATCHES,
        ),
    ],
    ids=["alerts", "matches"],
)
def test_hot_key_in_one_hour_is_split_into_blocks(
    spark, deliver, tmp_path, monkeypatch, define, feeds, table, sql
):
    rng = random.Random(3)
    captured_blocks = []
    original_split = ordered.in_even_blocks

    def make_row(index: int) -> dict:
        timestamp = f"2024-06-25 12:0{rng.randrange(3)}"
        origin = "HOT" if index % 3 == 0 else str(index % 50)
        return {
            "origin": origin,
            "price": rng.randint(50, 400),
            "received_at": timestamp,
            "submitted_at": timestamp,
        }

    def split_and_capture(*args) -> DataFrame:
        blocks_df = original_split(*args)
        captured_blocks.append(blocks_df.toPandas())
        return blocks_df

    monkeypatch.setattr(ordered, "in_even_blocks", split_and_capture)
    batches = [make_table(spark, feed, map(make_row, range(2400))) for feed in feeds]
    for feed, batch_df in zip(feeds, batches):
        batch_df.write.parquet(str(tmp_path / f"{feed}.parquet"))
    job = deliver(define, *batches)
    job.drain()
    assert_same_rows(job.read(table), run_sql(sql, str(tmp_path)))
    [hot_key_pdf] = captured_blocks
    assert (
        set(hot_key_pdf.origin) == {"HOT"}
        and hot_key_pdf["_block"].value_counts().max() < len(hot_key_pdf) / 4
    )


def test_matching_handles_either_feed_arriving_first(
    awkward, deliver, drain_with_a_stop
):
    request_dfs = make_out_of_order_batches(awkward.requests)
    offer_dfs = make_out_of_order_batches(awkward.observations)
    deliver(
        requests.match_cheaper_offers, request_dfs[0], offer_dfs[0].limit(0)
    ).drain()
    deliver(
        requests.match_cheaper_offers, request_dfs[0].limit(0), offer_dfs[0]
    ).drain()
    job = drain_with_a_stop(
        deliver(requests.match_cheaper_offers, request_dfs[1], offer_dfs[1])
    )
    expected = run_sql(streams_sql.STREAM_CHEAPER_FARE_MATCHES, awkward.folder)
    assert_same_rows(job.read("matches"), expected)


def test_matching_scans_first_batch_once_and_later_batches_twice(spark, deliver):
    requests_df = make_table(spark, "deal_requests", [{}] * 10)
    offers_df = make_table(spark, "fare_observations", [{}] * 90)
    assert (
        process_and_count_input_rows(
            deliver(requests.match_cheaper_offers, requests_df, offers_df)
        )
        == 100
    )
    assert (
        process_and_count_input_rows(
            deliver(requests.match_cheaper_offers, requests_df, offers_df)
        )
        == 200
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000], ids=["shuffled", "broadcast"])
def test_matching_tolerates_invalid_batches_and_duplicates(
    spark, deliver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(requests, "BROADCAST_LIMIT_ROWS", broadcast_limit)
    invalid_rows = [
        {"origin": None},
        {"departure_date": None},
        {"fare_class": None},
        {"price": None},
        {"price": 0},
    ]
    offer = {
        "observation_id": 9,
        "booking_date": None,
        "received_at": "2024-07-01 12:00",
        "price": 90,
    }
    invalid_batch = (
        invalid_rows,
        [
            offer | row | {"observation_id": index}
            for index, row in enumerate(invalid_rows)
        ],
    )
    for request_rows, offer_rows in (
        invalid_batch,
        ([{"request_id": 8}] * 2, []),
        invalid_batch,
        ([], [offer] * 2),
    ):
        batches = make_table(spark, "deal_requests", request_rows), make_table(
            spark, "fare_observations", offer_rows
        )
        job = deliver(requests.match_cheaper_offers, *batches)
        job.drain()
    assert collect_sorted_rows(
        job.read("matches"), "request_id", "observation_id", "saving"
    ) == [(8, 9, "10.00")]


def test_seven_day_match_window_excludes_start_and_includes_end(spark, deliver):
    timestamps = [
        "2024-06-25 12:00",
        "2024-06-25 12:00:00.000001",
        "2024-07-02 12:00",
        "2024-07-02 12:00:00.000001",
    ]
    requests_df = make_table(
        spark, "deal_requests", [{"origin": ts} for ts in timestamps]
    )
    offers_df = make_table(
        spark,
        "fare_observations",
        [{"origin": ts, "received_at": ts, "price": 99} for ts in timestamps],
    )
    job = deliver(requests.match_cheaper_offers, requests_df, offers_df)
    job.drain()
    assert collect_sorted_rows(job.read("matches"), "request_id", "saving") == [
        (2, "1.00"),
        (3, "1.00"),
    ]


def test_ineligible_offers_are_pruned_before_matching(spark, deliver, monkeypatch):
    original_distinct = requests.distinct_with_positions
    input_counts = []

    def record_input_count(df: DataFrame, *args) -> DataFrame:
        input_counts.append(df.count())
        return original_distinct(df, *args)

    monkeypatch.setattr(requests, "distinct_with_positions", record_input_count)
    too_early = ("2024-06-25 11:00", 50)
    too_late = ("2024-07-02 13:00", 50)
    too_expensive = ("2024-06-26 12:00", 100)
    ineligible_offers = [
        {"received_at": ts, "price": price}
        for ts, price in [too_early, too_late, too_expensive] * 100
    ]
    offers_df = make_table(
        spark,
        "fare_observations",
        [*ineligible_offers, {"received_at": "2024-07-01 12:00", "price": 90}],
    )
    job = deliver(
        requests.match_cheaper_offers,
        make_table(spark, "deal_requests", [{}]),
        offers_df,
    )
    job.drain()
    assert collect_sorted_rows(
        job.read("matches"), "request_id", "observation_id", "saving"
    ) == [(1, 301, "10.00")]
    assert input_counts == [2]


def test_redelivered_quotes_are_enriched_once(awkward, deliver, drain_with_a_stop):
    for batch_df, uncommitted in (
        (make_out_of_order_batches(awkward.quotes)[0], "enriched"),
        (awkward.quotes, None),
    ):
        job = deliver(
            partial(quotes.enrich_arriving_quotes, lookups=awkward.lookups), batch_df
        )
        drain_with_a_stop(job, "append", uncommitted)
    assert_same_rows(
        job.read("enriched"), run_sql(streams_sql.STREAM_ENRICH_QUOTES, awkward.folder)
    )


def test_running_job_picks_up_new_files_and_quarantines_malformed_lines(spark, deliver):
    # The malformed lines are synthetic test data.
    first_df, second_df = (
        make_table(spark, "bronze_lines", [{"payload": payload}, {"payload": "{}"}])
        for payload in ("", '{"data":[')
    )
    job = deliver(quotes.flatten_arriving_lines, first_df)
    queries = job.start("100 milliseconds")
    try:
        deliver(quotes.flatten_arriving_lines, second_df)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(job.read("quarantine"), "reason") == [
        ("blank",),
        ("corrupt",),
    ]
