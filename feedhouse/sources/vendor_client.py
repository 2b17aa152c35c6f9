"""Executor-side vendor client that fetches a page range until pagination ends or a page fails.

This module is pickled by value and shipped to the executors, so it imports nothing else from this package.
"""

import json
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_PLACEHOLDER = "<page>"

# Sentinel page number recorded for a call that got no response. The requested page still counts as missing.
UNANSWERED = 0

Reply = tuple[int | None, str | None]

# Sends the request text for a feed and dealer. Returns (status, body), or None if there was no response.
Transport = Callable[[str, str | None, str], Reply | None]


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and batching settings for vendor requests.

    A request with more than ``pages_per_task`` pages is split across tasks. Requests are processed in groups of
    ``requests_per_group``, so an interruption loses at most one fetch round of one group.
    """

    concurrency: int = 8
    retries: int = 3
    backoff_seconds: float = 60.0
    pages_per_task: int = 16
    requests_per_group: int = 20_000


class PageRange(NamedTuple):
    """An inclusive page range of a request. ``failures`` counts the failed attempts at its first page so far.

    ``template`` contains ``PAGE_PLACEHOLDER`` in place of the page number.
    """

    feed: str
    dealer_id: str | None
    template: str
    first_page: int
    last_page: int
    failures: int = 0


class PageResponse(NamedTuple):
    asked_page: int
    page: int
    status: int | None
    fetched_at: datetime
    body: str | None
    has_next: bool


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to each feed's endpoint in ``urls``, using one HTTP session per task.

    ``credentials`` maps ``feed/dealer_id`` or a feed name to authentication query parameters. A statistics
    request identifies its dealer only by these, so it requires dealer-specific credentials. A request without
    credentials is rejected with a 401 without being sent, and ends up in the error table.
    """

    urls: Mapping[str, str]
    credentials: Mapping[str, Mapping[str, str]] = field(repr=False)
    timeout_seconds: float = 120.0

    @cached_property
    def _session(self):
        import requests

        return requests.Session()

    def __call__(self, feed: str, dealer_id: str | None, text: str) -> Reply | None:
        feed_auth_params = None if feed == "vin_stats" else self.credentials.get(feed)
        url = self.urls[feed]
        auth_params = self.credentials.get(f"{feed}/{dealer_id}", feed_auth_params)
        if auth_params is None:
            return 401, "not sent: there are no credentials for this request"
        form_headers = {"Content-Type": "application/x-www-form-urlencoded"}
        request_kwargs = {
            "listings": {
                "method": "GET",
                "url": f"{url}?{text}",
                "params": auth_params,
            },
            "vin_stats": {
                "method": "GET",
                "url": url,
                "params": {**auth_params, "body": text},
            },
            "auctions": {
                "method": "POST",
                "url": url,
                "params": auth_params,
                "data": text,
                "headers": form_headers,
            },
        }[feed]
        try:
            response = self._session.request(
                **request_kwargs, timeout=self.timeout_seconds
            )
        except OSError:
            return None
        return response.status_code, response.text


def _is_transient_failure(status: int | None) -> bool:
    return status is None or status == 429 or not 200 <= status < 500


def _has_next_page(
    feed: str, status: int | None, body: str | None, min_listings: int
) -> bool:
    """Return whether another page follows. Auction pagination stops if the reported total is below ``min_listings``."""
    try:
        payload = json.loads(body)
        if feed == "listings":
            entries = payload["TotalMetricsResult"]["vehicleDetailsResult"]
            return status not in (401, 404) and isinstance(entries, list)
        total = payload["totalListings"]
        is_past_total = isinstance(total, int) and 0 <= total < min_listings
        return (
            feed == "auctions"
            and total is not None
            and bool(payload["listings"])
            and not is_past_total
        )
    except (ValueError, TypeError, KeyError):
        return False


def answers(
    transport: Transport,
    page_range: PageRange,
    retries: int,
    retry_inline: bool = False,
) -> Iterator[PageResponse]:
    """Yield the responses for a page range, stopping before a page that fails transiently and has retries left.

    With ``retry_inline`` there is no backoff to wait for, so the page is retried here and fetching continues.

    Pagination is assumed to be infinite if the vendor returns the same body for the whole range, or more pages
    than it has listings. The request then has no terminal page and is later quarantined as incomplete.
    """
    body_hashes = set()
    for page in range(page_range.first_page, page_range.last_page + 1):
        request = (
            page_range.feed,
            page_range.dealer_id,
            page_range.template.replace(PAGE_PLACEHOLDER, str(page)),
        )
        response = transport(*request)
        failures = page_range.failures if page == page_range.first_page else 0
        while failures < retries and _is_transient_failure(response and response[0]):
            if not retry_inline:
                return
            response = transport(*request)
            failures = failures + 1
        status, body = response or (None, None)
        body_hashes.add(hash(body))
        is_last = page == page_range.last_page
        all_pages_identical = (
            is_last and page > page_range.first_page and len(body_hashes) == 1
        )
        has_next = (
            _has_next_page(page_range.feed, status, body, page if is_last else 0)
            and not all_pages_identical
        )
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        yield PageResponse(
            page, page if response else UNANSWERED, status, fetched_at, body, has_next
        )
        if not has_next:
            return
