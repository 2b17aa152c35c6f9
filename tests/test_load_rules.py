"""Tests for the load rules, each using a few synthetic rows with hand-computed expected results."""

from datetime import date, datetime

import pytest

from feedhouse.feeds import FEEDS
from feedhouse.plans.context import read_auction_listings, read_landing
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.warehouse.loads import load_feeds
from feedhouse.warehouse.store import Run, Warehouse
from tests.compare import assert_same_rows
from tests.odd_tables import write_tables

DAY = "2021-02-08"

SEED_TABLES = {
    "car_make": [
        {"id_car_make": 1, "name": "ALPHA"},
        {"id_car_make": 2, "name": "BETA"},
    ],
    "car_model": [
        {"id_car_model": 9, "id_car_make": 1, "name": "NINE"},
        {"id_car_model": 3, "id_car_make": 2, "name": "THREE"},
    ],
    "vehicle_views": [
        {
            "id": 1,
            "source": "listings",
            "vin": "OTHER SITE",
            "date_occurred": datetime(2021, 2, 8),
        }
    ],
    "odometer": [{"vin": "abc", "reading": 1, "date_taken": date(2021, 2, 8)}],
    "auctions": [
        {"vin": "BLANK CHANNEL", "auction_id": "1", "sale_channel": ""},
        {"vin": "REDATED", "auction_id": "2", "sale_date": date(2021, 2, 8)},
    ],
}

ADS = [
    {
        "vin": "PADDED",
        "vehiclemake": "  ford ",
        "vehiclemodel": "GT",
        "detailviews": "1",
    },
    {"vin": "SAME MODEL NAME", "vehiclemake": "Alpha", "vehiclemodel": "gt"},
    {"vin": "NO MODEL", "vehiclemake": "Ford", "detailviews": "2"},
    {"vin": "TWICE", "detailviews": "3"},
    {"vin": "TWICE", "detailviews": "4"},
    {"vin": None, "detailviews": "5"},
    {"vin": "PADDED", "detailviews": "99", "batch_id": 2, "dealer_id": "1"},
]

REPORTS = [
    {"vin": "ABC", "mileage": "100", "sale_date": "02/08/2021"},
    {"vin": "ABC", "mileage": "200", "sale_date": "02/09/2021"},
    {"vin": "RESPELLED", "sale_date": "02/08/2021"},
    {"vin": "RESPELLED", "sale_date": "2/8/2021"},
    *[
        {"vin": "NEW MAKE", "auction_id": str(auction_id), "make_id": "Gamma"}
        for auction_id in range(3)
    ],
    {"vin": "TWO MODELS", "auction_id": "1", "make_id": "Alpha", "model_id": "Nine"},
    {"vin": "TWO MODELS", "auction_id": "2", "make_id": "Beta", "model_id": "Three"},
    {"vin": "PADDED", "make_id": "Alpha", "model_id": "Nine", "engine": "V6"},
    {"vin": "BLANK CHANNEL", "auction_id": "1", "channel": None},
    {"vin": "REDATED", "auction_id": "2", "sale_date": "03/01/2021"},
]


def staged(rows: list[dict]) -> list[dict]:
    return [
        {"row_id": n, "batch_id": 1, "dealer_id": "0", "report_date": DAY} | row
        for n, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows_by_feed = {
        "listings": ADS,
        "vin_stats": [{"vin": "OTHER SITE", "vdps": "6"}],
        "auctions": REPORTS,
    }
    staged_tables = {
        f"staged_{name}": staged(rows) for name, rows in rows_by_feed.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("rules"), **SEED_TABLES, **staged_tables
    )


@pytest.fixture(scope="module")
def added(spark, data_dir, tmp_path_factory):
    """Load all feeds twice and return a helper that selects columns from a table's inserted rows.

    The helper's keyword arguments are equality filters, such as `vin="ABC"`.
    """
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")), data_dir)
    for run in (Run(), Run()):
        load_feeds(
            warehouse,
            {feed: read_landing(spark, data_dir, feed, run) for feed in FEEDS.values()},
            run,
        )
    inserted = {
        name: warehouse[name].additions().collect() for name in WAREHOUSE_TABLES
    }

    def select_inserted(
        table: str, *columns: str, **filters: str | None
    ) -> list[tuple]:
        return [
            tuple(row[name] for name in columns)
            for row in inserted[table]
            if filters.items() <= row.asDict().items()
        ]

    return select_inserted


def test_new_make_is_inserted_once_with_normalized_name(added):
    assert_same_rows(
        added("car_make", "id_car_make", "name"), [(3, "FORD"), (4, "GAMMA")]
    )


def test_same_model_name_under_two_makes_creates_two_models(added):
    assert_same_rows(
        added("car_model", "id_car_model", "id_car_make", "name"),
        [(10, 1, "GT"), (11, 3, "GT")],
    )


def test_vehicle_with_padded_make_is_loaded_and_not_overwritten_by_auction(added):
    assert added(
        "vehicles", "make_id", "model_id", "engine_description", vin="PADDED"
    ) == [(3, 11, None)]


def test_vin_without_model_loads_views_but_no_vehicle(added):
    assert (
        added("vehicle_views", "vdp", vin="NO MODEL"),
        added("vehicles", vin="NO MODEL"),
    ) == ([(2,)], [])


def test_views_are_not_deduplicated_within_a_batch(added):
    assert_same_rows(added("vehicle_views", "vdp", vin="TWICE"), [(3,), (4,)])


def test_view_with_null_vin_is_reinserted_on_replay(added):
    assert added("vehicle_views", "vdp", vin=None) == [(5,), (5,)]


def test_view_from_another_source_does_not_block_insert(added):
    assert added("vehicle_views", "source", "vdp", vin="OTHER SITE") == [
        ("vin_stats", 6)
    ]


def test_earlier_dealer_takes_precedence_for_same_vin_and_day(added):
    assert added("vehicle_views", "vdp", vin="PADDED") == [(1,)]


def test_listings_differing_in_date_format_are_deduplicated_on_load_despite_null_id(
    spark, data_dir, added
):
    assert (
        read_auction_listings(spark, data_dir, Run())
        .filter("vin = 'RESPELLED'")
        .count()
        == 2
    )
    assert added("auctions", "auction_id", "sale_date", vin="RESPELLED") == [
        (None, date(2021, 2, 8))
    ]


def test_odometer_readings_match_vin_case_insensitively(added):
    assert added("odometer", "vin", "reading", "date_taken") == [
        ("ABC", 200, date(2021, 2, 9))
    ]


def test_vehicle_uses_max_model_id_and_its_make(added):
    assert added("vehicles", "make_id", "model_id", vin="TWO MODELS") == [(1, 9)]


@pytest.mark.parametrize("vin", ["BLANK CHANNEL", "REDATED"])
def test_existing_listing_matches_despite_null_channel_or_new_sale_date(added, vin):
    assert added("auctions", vin=vin) == []
