"""Tests for API fetching with fake vendor transports. All URLs and credentials are dummy values."""

import json
from datetime import date
from types import SimpleNamespace
from urllib.parse import parse_qs

import pytest
import requests
from pyspark import TaskContext

from feedhouse.facts import with_report_day
from feedhouse.feeds import VIN_STATS
from feedhouse.sources import fetch
from feedhouse.sources.fetch import fetch_missing
from feedhouse.sources.pages import validate_requests
from feedhouse.sources.vendor_client import (
    PAGE_PLACEHOLDER,
    FetchPolicy,
    HttpTransport,
    PageRange,
    answers,
)
from feedhouse.sources.vendor_requests import plan_requests
from feedhouse.warehouse.catch_up import catch_up, find_missing_requests
from tests.compare import assert_same_rows

NO_BACKOFF_POLICY = FetchPolicy(concurrency=2, backoff_seconds=0)


def vendors(closed_dealer: str | None):
    """Return a fake transport that serves two pages of ads per dealer and 1,003 auction listings.

    Listings requests for `closed_dealer` return HTTP 401.
    """

    def transport(feed, dealer_id, payload):
        params = parse_qs(payload)
        if feed == "vin_stats":
            return 200, json.dumps({"vin_stats": [json.loads(payload)]})
        if feed == "auctions":
            listing_count = {"1": 1000, "2": 3}.get(params["pageNumber"][0], 0)
            return 200, json.dumps(
                {"totalListings": 1003, "listings": [{}] * listing_count}
            )
        if dealer_id == closed_dealer:
            return 401, "{}"
        body = json.dumps({"TotalMetricsResult": {"vehicleDetailsResult": [{}]}})
        return (200, body) if int(params["start"][0]) <= 2 else (404, None)

    return transport


def test_stores_each_response_once_and_refetches_only_failures(spark, warehouse):
    dealer_rows = [
        (1, "listings", "9"),
        (2, "listings", "007"),
        (3, "listings", "9"),
        (4, "vin_stats", "9"),
    ]
    dealers_df = spark.createDataFrame(
        dealer_rows, "dealer_seq long, feed string, dealer_id string"
    )
    requests_df = plan_requests(dealers_df, date(2024, 1, 9), date(2024, 1, 9))
    pages_table = warehouse.pages()

    first_df = fetch_missing(
        pages_table,
        requests_df,
        vendors(closed_dealer="007"),
        NO_BACKOFF_POLICY,
        "first",
    )
    assert_same_rows(
        validate_requests(first_df).outcomes().collect(),
        [
            ("auctions", 1, "ok", 3, 1003),
            ("listings", 2, "ok", 3, 2),
            ("listings", 3, "unauthorized", 1, 0),
            ("vin_stats", 4, "ok", 1, 1),
        ],
    )
    assert_same_rows(
        fetch_missing(
            pages_table, requests_df, None, NO_BACKOFF_POLICY, "first"
        ).collect(),
        first_df.collect(),
    )

    second_df = fetch_missing(
        pages_table,
        requests_df,
        vendors(closed_dealer=None),
        NO_BACKOFF_POLICY,
        "second",
    )
    assert_same_rows(
        second_df.select("batch_id", "dealer_id", "page").collect(),
        [(5, "007", page) for page in (1, 2, 3)],
    )
    assert (
        pages_table.read().select("page_id").distinct().count()
        == pages_table.read().count()
        == 11
    )


def test_long_report_is_split_across_tasks_and_fully_fetched(spark, warehouse):
    def transport(feed, dealer_id, payload):
        page = int(parse_qs(payload)["start"][0])
        task_id = TaskContext.get().taskAttemptId()
        body = json.dumps(
            {"TotalMetricsResult": {"vehicleDetailsResult": [page]}, "task": task_id}
        )
        return (200, body) if page <= int(dealer_id) else (404, None)

    dealer_rows = [(1, "listings", "1"), (2, "listings", "4"), (3, "listings", "21")]
    dealers_df = spark.createDataFrame(
        dealer_rows, "dealer_seq long, feed string, dealer_id string"
    )
    requests_df = plan_requests(dealers_df, date(2024, 1, 9), date(2024, 1, 9)).filter(
        "feed = 'listings'"
    )
    policy = FetchPolicy(concurrency=4, pages_per_task=2)
    pages_df = fetch_missing(warehouse.pages(), requests_df, transport, policy, "first")

    expected = [(1, "ok", 2, 1), (2, "ok", 5, 4), (3, "ok", 22, 21)]
    assert_same_rows(
        validate_requests(pages_df).outcomes().drop("feed").collect(), expected
    )
    long_report_rows = pages_df.filter("batch_id = 3").collect()
    assert sorted(row.page for row in long_report_rows) == [
        *range(1, 24),
        25,
        27,
        29,
        31,
    ]
    assert (
        len({json.loads(row.body)["task"] for row in long_report_rows if row.body}) > 6
    )


def plan_vin_stats_requests(spark, *dealer_ids: str):
    dealers_df = spark.createDataFrame(
        list(enumerate(dealer_ids)), "dealer_seq long, dealer_id string"
    )
    requests_df = plan_requests(
        dealers_df.selectExpr("*", "'vin_stats' AS feed"),
        date(2024, 1, 9),
        date(2024, 1, 9),
    )
    return requests_df.filter("feed = 'vin_stats'")


def test_retries_transient_failures_in_rounds_with_exponential_backoff(
    spark, warehouse, tmp_path, monkeypatch
):
    statuses = {
        "a": [200],
        "b": [404],
        "c": [None, 429, 200],
        "d": [503, 104, 500, 502],
        "e": [None] * 4,
    }

    def transport(feed, dealer_id, payload):
        with open(tmp_path / dealer_id, "ab") as call_log:
            status = statuses[dealer_id][call_log.tell()]
            call_log.write(b".")
        return status and (status, '{"vin_stats": []}' if status == 200 else "busy")

    sleep_calls = []
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=sleep_calls.append))
    pages_df = fetch_missing(
        warehouse.pages(),
        plan_vin_stats_requests(spark, *statuses),
        transport,
        FetchPolicy(2),
        "first",
    )
    assert sleep_calls == [60, 120, 240]
    assert dict(pages_df.select("dealer_id", "status").collect()) == {
        key: codes[-1] for key, codes in statuses.items()
    }
    outcomes = [
        row.outcome for row in sorted(validate_requests(pages_df).outcomes().collect())
    ]
    assert outcomes == ["ok", "not_available", "ok", "bad_body", "incomplete"]


def test_retries_without_backoff_run_in_a_single_round(spark, warehouse, tmp_path):
    statuses = {
        "1": [503, 200],
        "2": [200],
        "3": [None] * 4,
        "4": [429, 500, 200],
        "5": [404],
    }

    def transport(feed, dealer_id, payload):
        (page,) = parse_qs(payload)["start"]
        with open(tmp_path / page, "ab") as call_log:
            status = statuses[page][call_log.tell()]
            call_log.write(b".")
        return status, json.dumps(
            {"TotalMetricsResult": {"vehicleDetailsResult": [page]}}
        )

    requests_df = spark.sql(
        "SELECT 'listings' AS feed, '9' AS dealer_id, DATE '2024-01-09' request_date, 1 AS run_order"
    )
    pages_df = fetch_missing(
        warehouse.pages(), requests_df, transport, NO_BACKOFF_POLICY, "first"
    )
    assert_same_rows(
        pages_df.select("page", "status").collect(),
        [(int(key), codes[-1]) for key, codes in statuses.items()],
    )
    assert [(tmp_path / page).stat().st_size for page in statuses] == list(
        map(len, statuses.values())
    )
    assert len(warehouse.pages().folders()) == 1


def test_retries_failures_from_all_groups_together(spark, warehouse, monkeypatch):
    def transport(feed, dealer_id, payload):
        return (503, "busy") if dealer_id in "adg" else (200, "{}")

    sleep_calls = []
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=sleep_calls.append))
    requests_df = plan_vin_stats_requests(spark, *"abcdefg")
    policy = FetchPolicy(2, retries=1, requests_per_group=3)
    pages_df = fetch_missing(warehouse.pages(), requests_df, transport, policy, "first")
    assert sleep_calls == [60] and len(warehouse.pages().folders()) == 4
    expected = [(dealer_id, *transport("", dealer_id, "")) for dealer_id in "abcdefg"]
    assert_same_rows(pages_df.select("dealer_id", "status", "body").collect(), expected)


def test_restart_does_not_refetch_stored_pages(spark, warehouse):
    def make_transport(*allowed_dealer_ids: str):
        return lambda feed, dealer_id, payload: dict.fromkeys(
            allowed_dealer_ids, (200, "{}")
        )[dealer_id]

    requests_df = plan_vin_stats_requests(spark, "a", "b", "c")
    policy = FetchPolicy(2, requests_per_group=2)
    with pytest.raises(Exception, match="KeyError"):
        fetch_missing(
            warehouse.pages(), requests_df, make_transport("a", "b"), policy, "first"
        )
    pages_df = fetch_missing(
        warehouse.pages(), requests_df, make_transport("c"), policy, "first"
    )
    assert_same_rows(
        pages_df.select("batch_id", "dealer_id").collect(),
        [(1, "a"), (2, "b"), (3, "c")],
    )


def test_first_listed_dealer_takes_precedence_for_shared_vin(spark, warehouse, run):
    def transport(feed, dealer_id, payload):
        counts = {"9": 90, "1": 10, "5": "N/A"}
        body = json.dumps(
            {
                "vin_stats": [
                    {"vin": vin, "vdps": counts.get(dealer_id)}
                    for vin in ("SHARED", dealer_id)
                ]
            }
        )
        return 200 if dealer_id in counts else 404, body

    dealer_rows = [
        (dealer_seq, "vin_stats", dealer_id)
        for dealer_seq, dealer_id in enumerate("591793")
    ]
    dealers_df = spark.createDataFrame(
        dealer_rows, "dealer_seq long, feed string, dealer_id string"
    )
    staged = {
        VIN_STATS: spark.sql("SELECT '3' AS dealer_id, '2024-01-09' AS report_date")
    }
    report_df = catch_up(
        warehouse,
        dealers_df,
        staged,
        (date(2024, 1, 9), date(2024, 1, 9)),
        transport,
        NO_BACKOFF_POLICY,
        run,
    )
    assert_same_rows(
        report_df.select("dealer_id", "outcome", "loaded", "views_added").collect(),
        [
            ("5", "ok", False, 0),
            ("9", "ok", True, 2),
            ("1", "ok", True, 1),
            ("7", "not_available", False, 0),
        ],
    )
    inserted_df = warehouse["vehicle_views"].additions().select("vin", "vdp")
    assert_same_rows(inserted_df.collect(), [("SHARED", 90), ("9", 90), ("1", 10)])


def test_parses_each_distinct_report_date_once(spark, monkeypatch):
    parsed_row_counts = []

    def spy_with_report_day(df):
        parsed_row_counts.append(df.count())
        return with_report_day(df)

    monkeypatch.setattr(
        "feedhouse.warehouse.catch_up.with_report_day", spy_with_report_day
    )
    dealers_df = spark.sql(
        "SELECT 1L AS dealer_seq, 'vin_stats' AS feed, '7' AS dealer_id"
    )
    report_date_expr = "explode(array('2024-01-09', ' 2024-01-09T08:00:00', '2024-1-10', NULL)) AS report_date"
    staged = {
        VIN_STATS: spark.range(100).selectExpr("'7' AS dealer_id", report_date_expr)
    }
    missing_df = find_missing_requests(
        dealers_df, staged, date(2024, 1, 9), date(2024, 1, 10)
    )
    assert missing_df.select("dealer_id", "request_date").collect() == [
        ("7", date(2024, 1, 10))
    ]
    assert parsed_row_counts == [4]


def test_catch_up_backs_off_once_for_failures_from_all_groups(
    spark, warehouse, run, monkeypatch
):
    sleep_calls, day = [], date(2024, 1, 9)
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=sleep_calls.append))
    dealers_df = spark.range(3).selectExpr(
        "id AS dealer_seq", "'vin_stats' AS feed", "string(id) AS dealer_id"
    )
    staged = {
        VIN_STATS: spark.sql("SELECT '2' AS dealer_id, '2024-01-09' AS report_date")
    }
    policy = FetchPolicy(2, retries=1, requests_per_group=1)
    report_df = catch_up(
        warehouse, dealers_df, staged, (day, day), lambda *_: (503, "busy"), policy, run
    )
    assert sleep_calls == [60]
    assert_same_rows(
        report_df.select("dealer_id", "outcome").collect(),
        [("0", "bad_body"), ("1", "bad_body")],
    )


@pytest.mark.parametrize(
    ("feed", "answer", "goes_on"),
    [
        (
            "listings",
            lambda payload: {"TotalMetricsResult": {"vehicleDetailsResult": [payload]}},
            True,
        ),
        (
            "listings",
            lambda payload: {"TotalMetricsResult": {"vehicleDetailsResult": ["same"]}},
            False,
        ),
        (
            "auctions",
            lambda payload: {"totalListings": 10**10, "listings": [payload]},
            True,
        ),
        (
            "auctions",
            lambda payload: {"totalListings": 1003, "listings": [payload]},
            False,
        ),
    ],
)
def test_aborts_only_infinite_pagination(feed, answer, goes_on):
    page_range = PageRange(feed, "9", f"start={PAGE_PLACEHOLDER}", 2_000_001, 2_000_003)
    pages = answers(
        lambda _, __, payload: (200, json.dumps(answer(payload))), page_range, retries=0
    )
    assert [page.has_next for page in pages] == [True, True, goes_on]


def test_http_transport_adds_credentials(monkeypatch):
    sent_requests = []

    def fake_send(_, request, **kwargs):
        sent_requests.append((request.method, request.url, request.body))
        if len(sent_requests) > 3:
            raise requests.ConnectionError
        return SimpleNamespace(status_code=200, text="answer")

    monkeypatch.setattr(requests.Session, "send", fake_send)
    urls = {
        feed: f"https://{feed}.example/"
        for feed in ("listings", "vin_stats", "auctions")
    }
    transport = HttpTransport(
        urls,
        dict.fromkeys(urls, {"key": "test-all"}) | {"vin_stats/9": {"key": "test-9"}},
    )
    assert [transport(feed, "9", "a=1") for feed in urls] == [(200, "answer")] * 3
    assert sent_requests == [
        ("GET", "https://listings.example/?a=1&key=test-all", None),
        ("GET", "https://vin_stats.example/?key=test-9&body=a%3D1", None),
        ("POST", "https://auctions.example/?key=test-all", "a=1"),
    ]
    assert transport("vin_stats", "8", "a=1")[0] == 401 and len(sent_requests) == 3
    assert transport("listings", "9", "a=1") is None
