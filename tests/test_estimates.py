"""Compare sketch estimates with exact results on edge-case, large and empty tables."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from feedhouse.plans import estimates
from feedhouse.plans.quality_sql import FEED_VINS
from feedhouse.plans.terms_sql import DATED_LISTINGS, week_start, normalize, valid_vin
from tests.compare import run_sql
from tests.odd_tables import write_tables


@pytest.fixture(params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT source, kind, CAST(date_trunc(kind, date_occurred) AS DATE),
            count(*), count(DISTINCT {valid_vin("vin")})
        FROM vehicle_views, (VALUES ('day'), ('week'), ('month')) periods (kind)
        WHERE {valid_vin("vin")} IS NOT NULL AND date_occurred IS NOT NULL AND vdp > 0 GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(estimates.approx_vin_reach(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual.vin_estimate == pytest.approx(expected[4], rel=0.05, abs=2)


def test_overlap_is_within_three_percent(spark, data_dir):
    _, feed_vins = run_sql(
        data_dir, f"SELECT DISTINCT feed, {valid_vin('vin')} FROM ({FEED_VINS})"
    )
    results = estimates.approx_feed_overlap(spark, data_dir).collect()
    feed_pairs = [
        ("auctions", "listings"),
        ("auctions", "vin_stats"),
        ("listings", "vin_stats"),
    ]
    assert [row[:2] for row in results] == feed_pairs
    for row in results:
        vins_a, vins_b = (
            {vin for feed, vin in feed_vins if feed == name and vin} for name in row[:2]
        )
        assert (row.vins_a, row.vins_b) == pytest.approx(
            (len(vins_a), len(vins_b)), rel=0.03
        )
        assert row.shared_vins == pytest.approx(
            len(vins_a & vins_b), abs=0.03 * len(vins_a | vins_b)
        )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"""SELECT {normalize("vehiclemake")}, {week_start("report_day")}, list(price ORDER BY price)
        FROM {DATED_LISTINGS} WHERE price IS NOT NULL AND vehiclemake IS NOT NULL GROUP BY ALL""",
    )
    results = sorted(estimates.approx_price_quantiles(spark, data_dir).collect())
    for row, (make, week, prices) in zip(results, sorted(groups), strict=True):
        assert row[:3] == (make, week, len(prices))
        assert list(row[3:]) == sorted(row[3:])
        for quantile, price in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.005) * len(prices) + 1
            assert bisect_right(prices, price) >= (quantile - 0.005) * len(prices) - 1


def test_quantiles_preserve_decimal_precision_for_extreme_prices(spark, tmp_path):
    prices = ["0.01", "99999999999999999.99"]
    rows = [
        {"report_date": "2024-01-01", "vehiclemake": "Kia", "listingprice": price}
        for price in prices
    ]
    (row,) = estimates.approx_price_quantiles(
        spark, write_tables(tmp_path, staged_listings=rows)
    ).collect()
    assert [row.p10, row.p99] == [Decimal(price) for price in prices]
