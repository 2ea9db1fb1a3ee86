"""Build price service requests and process their paginated responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.functions.conditions import all_not_null
from fareloom.functions.routes import route_label
from fareloom.operators.joins import join_by_key
from fareloom.operators.ordered import first_per_key
from fareloom.schema import ROUTE, ROUTE_DATE
from fareloom.sources.price_service import PAGE_COLUMNS, RetryPolicy, replay_calls

PAGE_KEY = (*ROUTE_DATE, "page_no")
HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def build_request_grid(watches: DataFrame) -> DataFrame:
    """Build one request per watched route and date, from ``start_date`` to ``end_date`` inclusive."""
    valid_watches = watches.filter(
        all_not_null(*ROUTE) & (F.col("start_date") <= F.col("end_date"))
    )
    return valid_watches.select(
        *ROUTE, F.explode(F.sequence("start_date", "end_date")).alias("departure_date")
    ).distinct()


def recorded_pages(
    requests: DataFrame, calls: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return each requested page's first successful response in the call log, within the retry limit."""
    successful_calls = calls.filter(
        (F.col("http_status") == HTTP_OK) & (F.col("attempt_no") <= policy.retries + 1)
    )
    responses = first_per_key(
        successful_calls.select(
            *PAGE_KEY, "attempt_no", "call_id", "has_next", "payload"
        ),
        PAGE_KEY,
        ["attempt_no", "call_id"],
    )
    requested_pages = join_by_key(responses, requests, ROUTE_DATE, "left_semi")
    return requested_pages.withColumn("error", F.lit(None).cast("string")).select(
        *PAGE_COLUMNS
    )


def replay_pages(
    requests: DataFrame, calls: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Replay requests against the call log with the same pagination and retry logic as a live fetch."""
    normalized_calls = calls.withColumns(
        {
            "refused": ~F.col("http_status").eqNullSafe(HTTP_OK),
            "logged_attempt": F.col("attempt_no"),
            # Treat attempt numbers below 1 as the first attempt.
            "attempt_no": F.greatest("attempt_no", F.lit(1)),
        }
    )
    attempts = first_per_key(
        normalized_calls,
        [*PAGE_KEY, "attempt_no"],
        ["refused", "logged_attempt", "call_id"],
    )
    response_cols = ["page_no", "attempt_no", "http_status", "has_next", "payload"]
    responses = attempts.groupBy(*ROUTE_DATE).agg(
        F.collect_list(F.struct(*response_cols)).alias("calls")
    )
    return replay_calls(
        requests.select(*ROUTE_DATE).join(responses, list(ROUTE_DATE), "left"), policy
    )


def resolve_request_outcomes(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each request's ``status``, the number of consecutive ``pages`` received, and any ``error``.

    Every request expects page 1, and each page with ``has_next`` expects the next one. Pagination
    therefore stops at the lowest page that is either final or expected but missing. Computing that as
    a minimum avoids iterating over or sorting the pages, however many there are.
    """
    is_received = F.col("error").isNull()
    pages = pages.filter(F.col("page_no") >= 1)
    expected_pages = requests.select(*ROUTE_DATE, F.lit(1).alias("page_no")).union(
        pages.filter(is_received & F.col("has_next")).select(
            *ROUTE_DATE, F.col("page_no").cast("bigint") + 1
        )
    )
    page_states = (
        pages.select(*PAGE_KEY, is_received.alias("arrived"), "has_next", "error")
        .unionByName(expected_pages, allowMissingColumns=True)
        .fillna(False, ["arrived", "has_next"])
        .groupBy(*PAGE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("arrived", "has_next", "error")))
    )
    last_pages = first_per_key(
        page_states.filter(~(F.col("arrived") & F.col("has_next"))),
        ROUTE_DATE,
        ["page_no"],
    )
    return last_pages.select(
        *ROUTE_DATE,
        F.when(last_pages.arrived, "complete").otherwise("failed").alias("status"),
        F.when(last_pages.arrived, last_pages.page_no)
        .otherwise(last_pages.page_no - 1)
        .cast("int")
        .alias("pages"),
        F.when(
            ~last_pages.arrived, F.coalesce("error", F.lit("no successful call"))
        ).alias("error"),
    )


def select_pages_to_land(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each completed request's pages, from page 1 to its final page, that have a payload."""
    completed_requests = outcomes.filter(F.col("status") == "complete").select(
        *ROUTE_DATE, "pages"
    )
    candidates = join_by_key(
        pages.filter(all_not_null("payload")), completed_requests, ROUTE_DATE, "inner"
    )
    return candidates.filter(F.col("page_no").between(1, F.col("pages"))).select(
        *PAGE_KEY, "payload"
    )


def as_bronze_lines(pages: DataFrame) -> DataFrame:
    """Convert pages to bronze records with a deterministic ID, route label and departure year and month."""
    return pages.select(
        F.xxhash64(*PAGE_KEY).alias("line_id"),
        route_label().alias("route_label"),
        F.year("departure_date").alias("folder_year"),
        F.month("departure_date").alias("folder_month"),
        "payload",
    )


def daily_call_health(
    calls: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Summarize calls, throttling, timeouts and page outcomes by the date each page was first requested."""
    status = F.col("http_status")
    page_stats = calls.groupBy(*PAGE_KEY).agg(
        F.min("called_at").cast("date").alias("call_date"),
        F.count("*").alias("calls"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled_calls"),
        F.count_if(status.isNull()).alias("timed_out_calls"),
        F.min(F.when(status == HTTP_OK, F.col("attempt_no"))).alias("first_success"),
    )
    first_success = F.col("first_success")
    max_attempts = policy.retries + 1
    return page_stats.groupBy("call_date").agg(
        F.count("*").alias("pages"),
        *(
            F.sum(name).alias(name)
            for name in ("calls", "throttled_calls", "timed_out_calls")
        ),
        F.count_if(first_success <= 1).alias("first_try_pages"),
        F.count_if(first_success.between(2, max_attempts)).alias("retried_pages"),
        F.count_if(first_success.isNull() | (first_success > max_attempts)).alias(
            "lost_pages"
        ),
    )
