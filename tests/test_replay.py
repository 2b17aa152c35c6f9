"""Test that batches prepared once load the same data as their landing rows, however often they are replayed."""

from feedhouse.feeds import FEEDS
from feedhouse.plans.context import read_landing
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.session import run_concurrently
from feedhouse.warehouse.loads import load_feeds, prepare_feeds
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.vehicles import deduplicate_ads
from tests.compare import assert_same_rows
from tests.odd_tables import write_tables

AD_COLUMNS = ("row_id", "batch_id", "vin", "vehiclemake", "vehiclemodel", "vehicleyear")

# Synthetic ads: those that can affect the load result, followed by duplicates of them.
SIGNIFICANT_ADS = [
    (9001, 1, "DAILY", "Alpha", "One", None),
    (9003, 1, "DAILY", "Alpha", "One", "2020"),
    (9004, 1, "DAILY", "Alpha", "One", "2021"),
    (9010, 1, "IN PARTS", "Beta", None, "2019"),
    (9011, 2, "IN PARTS", "Beta", None, "2019"),
    (9012, 2, "IN PARTS", None, "Two", None),
    (9020, None, "NO BATCH", "Gamma", "Three", "2018"),
    (9021, 2, "NO BATCH", "Gamma", "Three", "2018"),
    (None, 1, "NO NUMBER", "Delta", "Four", "2017"),
    (9030, 1, "NO NUMBER", "Delta", "Four", "2017"),
    (9040, 1, None, "Beta", "Two", None),
]
DUPLICATE_ADS = [
    (9000, 2, "DAILY", "Alpha", "One", "2021"),
    (9005, 1, "DAILY", "Alpha", "One", "2020"),
    (9041, 2, None, "Beta", "Two", None),
]


def test_deduplicate_ads_keeps_first_row_of_earliest_batch(spark):
    ads_df = spark.createDataFrame(
        [*DUPLICATE_ADS, *SIGNIFICANT_ADS, *SIGNIFICANT_ADS], AD_COLUMNS
    )
    assert_same_rows(
        deduplicate_ads(ads_df).select(*AD_COLUMNS).collect(), SIGNIFICANT_ADS
    )


def test_prepared_and_direct_loads_produce_same_tables_and_quarantine(
    spark, odd_rows, tmp_path, run
):
    ads = [
        dict(zip(AD_COLUMNS, ad, strict=True)) for ad in SIGNIFICANT_ADS + DUPLICATE_ADS
    ]
    tables = odd_rows | {"staged_listings": odd_rows["staged_listings"] + ads}
    staged_with_duplicates = {
        name: rows + rows[::3]
        for name, rows in tables.items()
        if name.startswith("staged_")
    }
    data_dir = write_tables(tmp_path, **tables | staged_with_duplicates)
    landings = {
        feed: read_landing(spark, data_dir, feed, run) for feed in FEEDS.values()
    }

    def load_and_collect(name: str, feed_batches) -> list[list]:
        warehouse = Warehouse(spark, str(tmp_path / name), data_dir)
        load_feeds(warehouse, feed_batches, run)
        vins = {car.vin for car in warehouse["vehicles"].additions().collect()}
        assert {"DAILY", "IN PARTS", "NO BATCH", "NO NUMBER"} <= vins
        output_tables = [warehouse[table] for table in WAREHOUSE_TABLES] + list(
            map(warehouse.quarantine, landings)
        )
        return [
            output_table.read().drop("id").collect() for output_table in output_tables
        ]

    direct_results, prepared_results = run_concurrently(
        spark,
        lambda: load_and_collect("plain", landings),
        lambda: load_and_collect("prepared", prepare_feeds(spark, landings, run)),
    )
    for actual, expected in zip(prepared_results, direct_results, strict=True):
        assert_same_rows(actual, expected)
