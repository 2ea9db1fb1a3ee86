"""Fetch paginated prices from a live API as a Spark job over a DataFrame of requests."""

import datetime
import json
import math
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from http import HTTPStatus
from http.client import HTTPException
from itertools import count, islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from fareloom.schema import ROUTE_DATE

PAGE_COLUMNS = (*ROUTE_DATE, "page_no", "has_next", "payload", "error")
PAGES_SCHEMA = """origin string, destination string, departure_date date, page_no int,
    has_next boolean, payload string, error string"""
PAGES_PER_BATCH = 256
CALL_TIMEOUT_SECONDS = 60
TOKEN_MARGIN_SECONDS = 30


class Page(NamedTuple):
    payload: str | None
    has_next: bool


# (origin, destination, departure date, page number) -> page. A failed call raises OSError.
PageFetcher = Callable[[str, str, datetime.date, int], Page]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. Defaults to 10 retries per page, 30 seconds apart, and a 12-hour time limit per run."""

    retries: int = 10
    interval_seconds: float = 30
    time_limit_seconds: float = 12 * 60 * 60


def send_request(request: Request) -> bytes:
    with urlopen(request, timeout=CALL_TIMEOUT_SECONDS) as response:
        return response.read()


def links_to_next_page(payload: str) -> bool:
    """Return whether the response has ``meta.links.next``. A malformed response ends pagination."""
    try:
        return bool(json.loads(payload)["meta"]["links"]["next"])
    except (ValueError, KeyError, TypeError):
        return False


@dataclass
class HttpPriceClient:
    """A ``PageFetcher`` for a REST API that uses the OAuth 2 client credentials flow.

    Each task authenticates once and refreshes its token when it expires or is rejected. ``parameters``
    maps the API's query parameters to format templates filled from the request fields.
    """

    prices_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    parameters: Mapping[str, str] = field(
        default_factory=lambda: {
            "origin": "{origin}",
            "destination": "{destination}",
            "departureDate": "{date}",
            "page": "{page}",
        }
    )
    has_next: Callable[[str], bool] = links_to_next_page
    send: Callable[[Request], bytes] = send_request
    _token: str = field(default="", init=False, repr=False)
    _token_expiry: float = field(default=0.0, init=False, repr=False)

    def __call__(
        self, origin: str, destination: str, date: datetime.date, page: int
    ) -> Page:
        values = {
            "origin": origin,
            "destination": destination,
            "date": date,
            "page": page,
        }
        query = urlencode(
            {
                name: template.format(**values)
                for name, template in self.parameters.items()
            }
        )
        request = Request(f"{self.prices_url}?{query}")
        request.add_unredirected_header(
            "Authorization", f"Bearer {self._valid_token()}"
        )
        try:
            payload = self.send(request).decode(errors="replace")
        except HTTPError as exc:
            if exc.code == HTTPStatus.UNAUTHORIZED:
                self._token_expiry = 0.0
            raise
        return Page(payload, self.has_next(payload))

    def _valid_token(self) -> str:
        if time.time() >= self._token_expiry:
            form = {
                "grant_type": "client_credentials",
                "client_id": self.client_id,
                "client_secret": self.client_secret,
            }
            response_body = self.send(
                Request(self.token_url, data=urlencode(form).encode())
            )
            try:
                token_data = json.loads(response_body)
                self._token = token_data["access_token"]
                self._token_expiry = (
                    time.time()
                    + float(token_data.get("expires_in", "inf"))
                    - TOKEN_MARGIN_SECONDS
                )
            except (ValueError, KeyError, TypeError) as exc:
                raise OSError("the sign-in answer holds no token") from exc
        return self._token


def create_live_fetcher(
    fetch: PageFetcher,
    policy: RetryPolicy = RetryPolicy(),
    connections: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Wrap ``fetch_pages`` so that all calls in a run share one time limit, starting now."""
    started = time.time()
    return lambda requests: fetch_pages(requests, fetch, policy, connections, started)


def fetch_pages(
    requests: DataFrame,
    fetch: PageFetcher,
    policy: RetryPolicy = RetryPolicy(),
    connections: int | None = None,
    started: float | None = None,
) -> DataFrame:
    """Fetch all pages of each request using ``connections`` parallel tasks, returning one row per page.

    A page that exhausts its retries or misses the deadline yields an ``error`` row and ends pagination
    for that request only. The time limit is measured from ``started``, which defaults to now. Every
    action on the result calls the API again, so materialize it before reuse.
    """
    deadline = (started or time.time()) + policy.time_limit_seconds

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for batch in batches
            for request in batch.itertuples(index=False, name=None)
            for row in _paginate(request, fetch, policy, deadline)
        )
        while pages := list(islice(rows, PAGES_PER_BATCH)):
            yield pd.DataFrame(pages, columns=PAGE_COLUMNS)

    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    return (
        requests.select(*ROUTE_DATE)
        .repartition(num_partitions, *ROUTE_DATE)
        .mapInPandas(fetch_partition, PAGES_SCHEMA)
    )


def replay_calls(requests: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Simulate ``fetch_pages`` using each request's logged ``calls``, one per page and attempt.

    Logged responses do not depend on timing, so retry delays and the time limit are disabled.
    """
    no_delay_policy = replace(policy, interval_seconds=0)

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row
            for batch in batches
            for *request, calls in batch.itertuples(index=False, name=None)
            for row in _paginate(
                tuple(request),
                _create_replay_fetcher([] if calls is None else calls),
                no_delay_policy,
                math.inf,
            )
        )
        while pages := list(islice(rows, PAGES_PER_BATCH)):
            yield pd.DataFrame(pages, columns=PAGE_COLUMNS)

    return requests.select(*ROUTE_DATE, "calls").mapInPandas(
        replay_partition, PAGES_SCHEMA
    )


def _create_replay_fetcher(calls: Iterable[Mapping]) -> PageFetcher:
    """Create a fetcher for a single request. The nth call for a page replays the response logged for attempt n."""
    logged_calls = {(call["page_no"], call["attempt_no"]): call for call in calls}
    attempts = Counter()

    def fetch(origin: str, destination: str, date: datetime.date, page: int) -> Page:
        attempts[page] += 1
        call = logged_calls.get((page, attempts[page]))
        if call is None or pd.isna(call["http_status"]):
            raise TimeoutError("no answer")
        if call["http_status"] != HTTPStatus.OK:
            raise ConnectionError(f"status {int(call['http_status'])}")
        return Page(call["payload"], bool(call["has_next"]))

    return fetch


def _paginate(
    request: tuple, fetch: PageFetcher, policy: RetryPolicy, deadline: float
) -> Iterator[tuple]:
    for page_no in count(1):
        try:
            page = _fetch_with_retries(request, page_no, fetch, policy, deadline)
        except (OSError, HTTPException) as exc:
            yield (*request, page_no, None, None, f"{type(exc).__name__}: {exc}")
            return
        yield (*request, page_no, page.has_next, page.payload, None)
        if not page.has_next:
            return


def _fetch_with_retries(
    request: tuple,
    page_no: int,
    fetch: PageFetcher,
    policy: RetryPolicy,
    deadline: float,
) -> Page:
    retries_left = policy.retries
    while time.time() < deadline:
        try:
            return fetch(*request, page_no)
        except (OSError, HTTPException):
            if retries_left == 0 or time.time() + policy.interval_seconds >= deadline:
                raise
        retries_left -= 1
        time.sleep(policy.interval_seconds)
    raise TimeoutError("the run's time limit has passed")
