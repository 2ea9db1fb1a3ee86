"""Streaming jobs for user-submitted ticket requests."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.money import from_cents, price_to_cents
from fareloom.models.forecast import Forecaster
from fareloom.operators.history import is_valid_observation
from fareloom.operators.joins import (
    BROADCAST_LIMIT_ROWS,
    broadcast_by_row_count,
    join_by_key,
)
from fareloom.operators.ordered import (
    distinct_with_positions,
    first_per_key,
    with_min_as_of,
)
from fareloom.schema import TICKET, TRIP
from fareloom.sources.files import StoragePath
from fareloom.sources.literals import create_literal_table
from fareloom.sources.scratch import materialize, scratch_folder
from fareloom.streaming.job import (
    ARRIVAL_DAY,
    StreamJob,
    append_and_aggregate,
    deduplicate_batch,
)


def score_arriving_requests(
    requests: DataFrame, forecaster: Forecaster, folder: str
) -> StreamJob:
    """Deduplicate and score requests, appending one verdict per request to ``verdicts``.

    The forecaster's curves are materialized up front, so batches do not run a model or read the history.
    """
    job = StreamJob(requests.sparkSession, folder)
    verdicts = job.date_table("verdicts", ARRIVAL_DAY, ["request_id"])
    scorer = replace(forecaster, changes=materialize(forecaster.changes))

    def score_batch(batch: DataFrame, _: int) -> None:
        scored = scorer.verdicts(
            deduplicate_batch(batch, verdicts, "request_id")
        ).withColumn("scored", F.isnull("reason"))
        verdicts.append(
            scored.select(
                "request_id", "price", "scored", "optimal_price", "verdict", ARRIVAL_DAY
            )
        )

    request_stream = requests.select(
        "request_id", *TICKET, F.to_date("submitted_at").alias(ARRIVAL_DAY)
    )
    return job.each_batch("verdicts", request_stream, score_batch)


def match_cheaper_offers(
    requests: DataFrame, observations: DataFrame, folder: str, within_days: int = 7
) -> StreamJob:
    """Maintain ``matches``: the first cheaper offer for each request's trip up to ``within_days`` days after submission.

    A stream-stream join would pair every request for a high-volume trip with every offer, and would need
    a watermark that drops late rows. Instead, both streams are appended to one ``events`` table. Each batch
    searches only its own trips within the matching window, and replaces a match only with an earlier
    one, so either stream can lag the other by any amount.
    """
    job = StreamJob(requests.sparkSession, folder)
    events = job.date_table("events", "day")
    matches = job.date_table("matches", ARRIVAL_DAY, ["request_id"])

    def select_earliest(candidates: DataFrame) -> DataFrame:
        return first_per_key(
            candidates, ["request_id"], ["received_at", "observation_id"]
        )

    def match_batch(batch: DataFrame, _: int) -> None:
        is_first_batch = not events.exists()
        row_count = F.count("*").alias("rows")
        epoch_days = F.collect_set(F.unix_date("day")).alias("days")
        batch_stats = append_and_aggregate(events, batch, row_count, epoch_days)
        batch_days = create_literal_table(
            job.spark, "day date", ({"day": day} for day in batch_stats["days"])
        )
        window_days = F.explode(
            F.sequence(F.date_sub("day", within_days), F.date_add("day", within_days))
        )
        window_events = events.read_days_of(batch_days.select(window_days.alias("day")))
        requests_df = window_events.filter("is_request")
        with scratch_folder(job.spark) as scratch:
            requests_df = materialize(
                (
                    requests_df
                    if is_first_batch
                    else _filter_requests_by_batch_trips(
                        requests_df, batch, batch_stats["rows"]
                    )
                ),
                scratch,
            )
            offers_df = _filter_candidate_offers(
                window_events.filter("NOT is_request"),
                requests_df,
                within_days,
                scratch,
            )
            new_matches = materialize(
                select_earliest(
                    _find_cheaper_offers(
                        requests_df.union(offers_df), within_days, scratch
                    )
                ),
                scratch,
            )
            matches.merge(
                new_matches,
                lambda existing, incoming: select_earliest(
                    existing.unionByName(incoming)
                ),
            )

    request_events = _to_events(requests, "request_id", "submitted_at", is_request=True)
    offer_events = _to_events(
        observations, "observation_id", "received_at", is_request=False
    )
    return job.each_batch("matches", request_events.union(offer_events), match_batch)


def _to_events(
    rows: DataFrame, id_column: str, time_column: str, is_request: bool
) -> DataFrame:
    return rows.filter(is_valid_observation()).select(
        *TRIP,
        F.to_date(time_column).alias("day"),
        F.lit(is_request).alias("is_request"),
        F.col(id_column).alias("id"),
        F.col(time_column).alias("at"),
        price_to_cents(F.col("price")).alias("cents"),
    )


def _filter_requests_by_batch_trips(
    requests: DataFrame, batch: DataFrame, batch_row_count: int
) -> DataFrame:
    """Filter requests to the batch's trips. Its row count bounds the number of trips, avoiding an extra count."""
    trips = batch.select(*TRIP).distinct()
    trips = (
        F.broadcast(trips)
        if batch_row_count <= BROADCAST_LIMIT_ROWS
        else trips.hint("merge")
    )
    return join_by_key(requests, trips, TRIP, "left_semi")


def _filter_candidate_offers(
    offers: DataFrame, requests: DataFrame, within_days: int, scratch: StoragePath
) -> DataFrame:
    """Drop offers that are too early, too late or too expensive for all requests in their trip and period.

    Time is binned into periods sized so that a request's matching window spans at most two. Each offer is checked
    against the aggregated request bounds for its trip and period, pruning most before the more expensive search.
    """

    def get_period(offset_days: int) -> Column:
        return F.floor((F.unix_date("day") + offset_days) / (within_days + 1))

    open_requests = requests.withColumn(
        "period", F.explode(F.sequence(get_period(0), get_period(within_days)))
    )
    request_bounds = open_requests.groupBy(*TRIP, "period").agg(
        F.min("at").alias("opens"),
        F.timestamp_add("day", F.lit(within_days), F.max("at")).alias("closes"),
        F.max("cents").alias("dearest"),
    )
    request_bounds = broadcast_by_row_count(materialize(request_bounds, scratch))
    joined = join_by_key(
        offers.withColumn("period", get_period(0)),
        request_bounds,
        [*TRIP, "period"],
        "inner",
    )
    candidates = joined.filter("at > opens AND at <= closes AND cents < dearest")
    return materialize(candidates.select(*offers.columns), scratch)


def _find_cheaper_offers(
    events: DataFrame, within_days: int, scratch: StoragePath
) -> DataFrame:
    """Return a small set of later, cheaper offers for each request that includes its earliest match.

    Uses divide and conquer: each trip's events are numbered chronologically and recursively split in half.
    Exactly one split separates a request from any later offer. Within that split, time order is guaranteed, so a
    running minimum ordered by price gives each request in the first half the earliest cheaper offer in the second.
    A trip with ``n`` events produces ``n log n`` rows, and no task holds more than one of its rows per price.
    """
    is_request = F.col("is_request")
    cents = F.col("cents")
    has_cheaper_offer = F.min(F.when(~is_request, cents)) < F.max(
        F.when(is_request, cents)
    )
    trips = events.groupBy(*TRIP).agg(
        has_cheaper_offer.alias("undercut"),
        F.length(F.bin(F.count("*") - 1)).alias("halvings"),
    )
    candidate_trips = broadcast_by_row_count(
        materialize(trips.filter("undercut").drop("undercut"), scratch)
    )
    candidate_events = materialize(
        join_by_key(events, candidate_trips, TRIP, "inner"), scratch
    )
    # Offers sort before requests on timestamp ties, because a match must be strictly later.
    order_by = ["at", "is_request", "id"]
    numbered = distinct_with_positions(candidate_events, TRIP, order_by, scratch)

    exploded = materialize(numbered, scratch).withColumn(
        "level", F.explode(F.sequence(F.lit(1), "halvings"))
    )
    exploded = exploded.withColumn("part", F.expr("shiftright(position, level)"))
    in_second_half = F.getbit("position", F.col("level") - 1) == 1
    requests = exploded.filter(is_request & ~in_second_half).withColumn(
        "limit", cents - 1
    )
    offers = exploded.filter(~is_request & in_second_half).withColumn("limit", cents)
    offers = offers.withColumn("offer", F.struct("at", "id", "cents"))
    matched = with_min_as_of(
        requests, offers, [*TRIP, "level", "part"], "limit", "offer"
    )
    return matched.filter(
        F.col("offer.at") <= F.timestamp_add("day", F.lit(within_days), "at")
    ).select(
        F.col("id").alias("request_id"),
        F.col("offer.id").alias("observation_id"),
        F.col("offer.at").alias("received_at"),
        from_cents(F.col("offer.cents")).alias("offer_price"),
        from_cents(cents - F.col("offer.cents")).alias("saving"),
        F.col("day").alias(ARRIVAL_DAY),
    )
