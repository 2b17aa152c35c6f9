import json
from datetime import date

from pyspark.sql import functions as F

from feedhouse.sources.pages import validate_requests
from tests.compare import assert_same_rows

REPORT = json.dumps({"TotalMetricsResult": {"vehicleDetailsResult": [{}, None]}})
LOTS = '{"totalListings": 3, "listings": [{}, {}, {}]}'
NO_LOTS = '{"totalListings": 3}'

# Each case holds a request's feed, its (page, status, body) responses and the expected validation outcome.
REQUESTS = [
    (
        "listings",
        [(1, 200, REPORT), (2, 500, REPORT), (3, 404, REPORT), (4, 200, REPORT)],
        ("ok", 3, 4),
    ),
    (
        "listings",
        [(1, 503, None), (1, 200, REPORT), (2, 404, None), (0, 401, None)],
        ("ok", 2, 2),
    ),
    ("listings", [(1, 404, None)], ("not_available", 1, 0)),
    ("listings", [(1, 200, REPORT), (2, 401, REPORT)], ("unauthorized", 2, 0)),
    ("listings", [(1, 200, REPORT), (3, 404, None)], ("incomplete", 2, 0)),
    (
        "listings",
        [(None, 200, REPORT), (-1, 200, REPORT), (9, 404, None), (9, 404, None)],
        ("incomplete", 1, 0),
    ),
    ("listings", [(2**31 - 1, 404, None)], ("incomplete", 1, 0)),
    ("listings", [(1, 200, REPORT + "junk"), (2, 404, None)], ("bad_body", 1, 0)),
    ("vin_stats", [(1, 401, '{"vin_stats": []}')], ("ok", 1, 0)),
    ("vin_stats", [(1, 200, '{"vin_stats": {}}')], ("bad_body", 1, 0)),
    ("vin_stats", [(1, 200, '{"vin_stats": [NaN]}')], ("bad_body", 1, 0)),
    ("auctions", [(1, 404, LOTS), (2, 200, LOTS), (3, 200, NO_LOTS)], ("ok", 3, 6)),
    (
        "auctions",
        [(1, 200, '{"totalListings": null, "listings": []}')],
        ("bad_body", 1, 0),
    ),
    *[
        (
            "vin_stats",
            [(1, 200, '{"vin_stats":[{"vin":"A"}]}' + suffix)],
            ("bad_body", 1, 0),
        )
        for suffix in (
            ',"x":1',
            ',"closed":true} junk',
            ",{}",
            ",",
            "]}",
            ",null]} junk",
            '],"x":[1',
            " {}",
        )
    ],
]


def make_pages(spark, responses: list[tuple]):
    rows = [
        (page_id, "007", date(2024, 1, 9), *response)
        for page_id, response in enumerate(responses)
    ]
    schema = "page_id long, dealer_id string, request_date date, feed string, batch_id long, page int, status int"
    return spark.createDataFrame(rows, f"{schema}, body string")


def make_single_page(spark, feed: str, body: str):
    return make_pages(spark, [(feed, 1, 1, 200, body)])


def test_validates_requests_page_by_page(spark):
    responses = [
        (feed, batch_id, *page)
        for batch_id, (feed, pages, _) in enumerate(REQUESTS)
        for page in pages
    ]
    validated = validate_requests(make_pages(spark, responses))
    assert_same_rows(
        validated.outcomes().collect(),
        [(feed, n, *outcome) for n, (feed, _, outcome) in enumerate(REQUESTS)],
    )
    usable = [
        (0, 1, 200),
        (0, 2, 500),
        (1, 1, 200),
        (8, 1, 401),
        (11, 1, 404),
        (11, 2, 200),
        (11, 3, 200),
    ]
    assert_same_rows(
        validated.usable_pages().select("batch_id", "page", "status").collect(), usable
    )
    failed = [response for response in responses if REQUESTS[response[1]][2][0] != "ok"]
    assert_same_rows(
        validated.failed_pages()
        .select("feed", "batch_id", "page", "status", "body")
        .collect(),
        failed,
    )


def test_pages_of_large_failed_request_are_distributed_across_partitions(spread_out):
    pages_df = make_pages(
        spread_out, [("listings", 1, page, 200, REPORT) for page in range(2, 802)]
    )
    partition_counts = (
        validate_requests(pages_df)
        .failed_pages()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 800
    assert max(count for _, count in partition_counts) < 200
