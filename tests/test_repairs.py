"""Test the warehouse state after repairs. The malformed values are synthetic test data."""

import pytest

from feedhouse.feeds import VIN_STATS
from feedhouse.functions.vin import proper_vin
from feedhouse.plans.context import read_vehicle_names
from feedhouse.storage.table import Table
from feedhouse.warehouse.deduplication import remove_repeats
from feedhouse.warehouse.landing import to_landing
from feedhouse.warehouse.loads import load_feed
from feedhouse.warehouse.repairs import deduplicate_catalog, release_batches
from feedhouse.warehouse.store import Run, Warehouse
from tests.compare import assert_same_rows


def test_repaired_batches_load_once_and_others_stay_quarantined_unchanged(
    spark, tmp_path, run, monkeypatch
):
    def quarantine_rows(lineage_schema: str, *rows: tuple) -> None:
        schema = f"{lineage_schema}, batch_id long, vin string, vdps string, srps string, report_date string"
        staged_df = spark.createDataFrame(
            [(*row, "2024-01-09") for row in rows], schema
        )
        load_feed(
            warehouse,
            VIN_STATS,
            to_landing(staged_df, VIN_STATS, run),
            Run(),
            tables=[],
        )

    def raise_connection_error(*_):
        raise ConnectionError

    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        quarantine_rows(
            "row_id long", (1, 10, None, "12.0", "N/A"), (2, 10, "A", "3", "4")
        )
    quarantine_rows(
        "page_id long, position int",
        (1, 0, 11, "B", "1_204", "5"),
        (2, 0, 12, "C", "2.0", "7 views"),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", raise_connection_error)
        release_batches(warehouse, VIN_STATS, run)

    assert_same_rows(
        release_batches(warehouse, VIN_STATS, run).collect(),
        [(10, "loaded", 2, 2), (11, "loaded", 1, 1)],
    )
    assert release_batches(warehouse, VIN_STATS, Run()).isEmpty()
    views_df = warehouse["vehicle_views"].read().select("vin", "vdp", "srp")
    assert_same_rows(
        views_df.collect(), [(None, 12, None), ("A", 3, 4), ("B", 1204, 5)]
    )
    assert warehouse.quarantine(VIN_STATS).read().select("vdp", "srp").collect() == [
        ("2.0", "7 views")
    ]

    quarantine_rows("row_id long", (3, 13, "D", "1.0", "1"))
    release_batches(warehouse, VIN_STATS, run)
    assert {
        row.batch_id for row in warehouse.quarantine(VIN_STATS).read().collect()
    } == {12, 13}


def test_deduplicate_catalog_preserves_vehicle_names(warehouse, run):
    names_before = read_vehicle_names(warehouse).collect()
    remapped_vins = {row.vin for row in deduplicate_catalog(warehouse, run).collect()}

    assert_same_rows(read_vehicle_names(warehouse).collect(), names_before)
    assert_same_rows(
        warehouse["car_make"].read().select("id_car_make").collect(), [(1,), (2,)]
    )
    models_df = warehouse["car_model"].read().select("id_car_model", "id_car_make")
    assert_same_rows(models_df.collect(), [(10, 1), (12, 2), (13, 2), (14, 4)])
    assert {
        row.vin
        for row in warehouse["vehicles"].read().collect()
        if row.date_updated == run.time
    } == remapped_vins
    assert deduplicate_catalog(warehouse, run).isEmpty()


def test_deduplication_reports_removed_counts_and_is_idempotent(warehouse):
    metric_prefixes = {
        "vehicles": "vehicles",
        "vehicle_views": "views",
        "odometer": "readings",
        "auctions": "auctions",
    }
    before = {name: warehouse[name].read() for name in metric_prefixes}
    report = remove_repeats(warehouse).collect()
    for name, prefix in metric_prefixes.items():
        after = warehouse[name].read()
        is_invalid_vin = proper_vin("vin").isNull()
        assert before[name].count() - after.count() == sum(
            row[f"{prefix}_removed"] for row in report
        )
        assert_same_rows(
            after.filter(is_invalid_vin).collect(),
            before[name].filter(is_invalid_vin).collect(),
        )

    folders = [warehouse[name].folders() for name in metric_prefixes]
    assert remove_repeats(warehouse).isEmpty()
    assert [warehouse[name].folders() for name in metric_prefixes] == folders
