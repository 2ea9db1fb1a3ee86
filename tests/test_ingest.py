import json
from functools import partial
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl

import pytest

from fareloom.jobs.ingest import ingest_fares
from fareloom.operators.paging import recorded_pages, build_request_grid
from fareloom.sources import price_service
from fareloom.sources.bronze import read_lines
from fareloom.sources.price_service import (
    HttpPriceClient,
    Page,
    RetryPolicy,
    fetch_pages,
)
from tests.support import Stop, day, make_table, collect_sorted_rows, stop

NO_WAIT = RetryPolicy(interval_seconds=0)


@pytest.fixture
def watches(spark):
    return make_table(
        spark,
        "watched_routes",
        [{"start_date": "2024-07-31", "end_date": "2024-08-01"}],
    )


def make_flaky_fetcher(failures_by_day: dict[int, int]):
    """Build a two-page fetcher whose second page times out the given number of times per day of the month."""
    call_counts = {}

    def fetch(origin, destination, date, page):
        call_counts[date, page] = call_counts.get((date, page), 0) + 1
        if page == 2 and call_counts[date, page] <= failures_by_day.get(date.day, 0):
            raise TimeoutError(f"call {call_counts[date, page]}")
        return Page(f"{date} é {page}", has_next=page == 1)

    return partial(fetch_pages, fetch=fetch, policy=NO_WAIT, connections=2)


def test_page_is_retried_ten_times_then_fails_only_its_request(spark, lake, watches):
    request_log = ingest_fares(lake, watches, make_flaky_fetcher({31: 10, 1: 11}))
    assert collect_sorted_rows(
        request_log,
        "departure_date",
        "status",
        "pages",
        "landed_lines",
        "landed_bytes",
        "error",
    ) == [
        ("2024-07-31", "complete", 2, 2, 30, None),
        ("2024-08-01", "failed", 1, 0, 0, "TimeoutError: call 11"),
    ]
    assert collect_sorted_rows(
        read_lines(spark, lake.bronze), "route_label", "payload"
    ) == [
        ("LHR-CDG", "2024-07-31 é 1"),
        ("LHR-CDG", "2024-07-31 é 2"),
    ]
    assert [path.name for path in Path(lake.bronze).glob("year=2024/month=*")] == [
        "month=07"
    ]


def test_rerun_fetches_only_failed_requests(spark, lake, watches):
    ingest_fares(lake, watches, make_flaky_fetcher({1: 11}))
    request_log = ingest_fares(lake, watches, make_flaky_fetcher({31: 11}))
    assert collect_sorted_rows(request_log, "status") == [("complete",), ("complete",)]
    assert read_lines(spark, lake.bronze).count() == 4


def test_crash_after_landing_does_not_duplicate_pages(spark, lake, small, monkeypatch):
    service = partial(recorded_pages, calls=small.table("api_calls"))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(lake.request_log, "upsert", stop)
        ingest_fares(lake, small.table("watched_routes"), service)
    landed_rows = collect_sorted_rows(read_lines(spark, lake.bronze))
    request_log = ingest_fares(lake, small.table("watched_routes"), service)
    assert collect_sorted_rows(read_lines(spark, lake.bronze)) == landed_rows
    assert request_log.groupBy().sum("landed_lines").first()[0] == len(landed_rows) > 0


def test_crash_during_fetch_does_not_refetch_completed_batches(spark, lake):
    watches = make_table(
        spark,
        "watched_routes",
        [{"end_date": "2024-07-12", "origin": code} for code in "ABC"],
    )
    batches = []

    def service(requests):
        batches.append(set(collect_sorted_rows(requests)))
        if len(batches) == 2:
            raise Stop
        return make_flaky_fetcher({})(requests)

    with pytest.raises(Stop):
        ingest_fares(lake, watches, service, slice_requests=4)
    request_log = ingest_fares(lake, watches, service)
    assert (
        batches[0]
        and batches[0] | batches[2]
        == set(collect_sorted_rows(build_request_grid(watches)))
        and not batches[0] & batches[2]
    )
    assert (
        collect_sorted_rows(request_log, "status") == [("complete",)] * 9
        and read_lines(spark, lake.bronze).count() == 18
    )


def test_requests_past_time_limit_fail_without_calling_service(watches):
    pages = fetch_pages(
        build_request_grid(watches),
        lambda *request: 1 / 0,
        RetryPolicy(time_limit_seconds=0),
        connections=1,
    )
    assert (
        collect_sorted_rows(pages, "error")
        == [("TimeoutError: the run's time limit has passed",)] * 2
    )


def test_retries_are_thirty_seconds_apart(monkeypatch):
    delays = []
    monkeypatch.setattr(price_service.time, "sleep", delays.append)

    def refuse_connection(*request):
        raise ConnectionError("refused")

    [row] = price_service._paginate(
        ("LHR", "CDG", day("2024-07-10")),
        refuse_connection,
        RetryPolicy(),
        float("inf"),
    )
    assert delays == [30] * 10 and row[-1] == "ConnectionError: refused"


def test_client_caches_token_and_reauthenticates_after_401():
    token_requests, api_calls = [], []

    def send(request):
        if request.data:
            token_requests.append(dict(parse_qsl(request.data.decode())))
            return json.dumps(
                {"access_token": f"token-{len(token_requests)}", "expires_in": 1800}
            ).encode()
        api_calls.append((request.full_url, request.get_header("Authorization")))
        if len(api_calls) == 2:
            raise HTTPError(request.full_url, 401, "expired", None, None)
        return (
            b'{"meta":{"links":{"next":"more"}}}'
            if len(api_calls) == 1
            else b'{"data":['
        )

    # The URLs, credentials and tokens are dummy test values.
    client = HttpPriceClient(
        "https://prices.invalid/q",
        "https://prices.invalid/token",
        "some-id",
        "some-secret",
        send=send,
    )
    request = ("LHR", "CDG", day("2024-07-10"))
    assert client(*request, 1).has_next
    with pytest.raises(HTTPError):
        client(*request, 2)
    assert client(*request, 2) == Page('{"data":[', has_next=False)

    assert (
        api_calls[0][0]
        == "https://prices.invalid/q?origin=LHR&destination=CDG&departureDate=2024-07-10&page=1"
    )
    assert [token for _, token in api_calls] == [
        "Bearer token-1",
        "Bearer token-1",
        "Bearer token-2",
    ]
    assert (
        token_requests
        == [
            {
                "grant_type": "client_credentials",
                "client_id": "some-id",
                "client_secret": "some-secret",
            }
        ]
        * 2
    )
    assert "some-secret" not in repr(client)
