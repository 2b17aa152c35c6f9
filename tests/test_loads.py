"""Tests for warehouse state after reruns, crash recovery and loads with different batch boundaries."""

from dataclasses import dataclass
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS
from feedhouse.plans.context import read_landing
from feedhouse.plans.upkeep_sql import CURRENT_INVENTORY_UPSERT
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.session import run_concurrently
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.table import Table
from feedhouse.warehouse.auctions import get_candidate_auctions, with_end_day
from feedhouse.warehouse.inventory import (
    get_active_ads,
    inventory_table,
    merge_inventory,
)
from feedhouse.warehouse.landing import to_landing
from feedhouse.warehouse.loads import QUARANTINE, TARGET_TABLES, load_feed
from feedhouse.warehouse.quarantine import find_invalid_values, filter_valid_batches
from feedhouse.warehouse.store import Run, Warehouse
from feedhouse.warehouse.vehicles import fill_descriptions
from feedhouse.warehouse.views import upsert_views, extract_views, get_candidate_views
from tests.compare import assert_same_rows, sum_scan_metric, run_sql


class CommitFailingTable(Table):
    """A table that writes its data files, then raises before committing them."""

    def draft_once(self, label, build_df):
        super().draft_once(label, build_df)
        raise ConnectionError(self.path)


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    failing_table: str = ""

    def __getitem__(self, name: str) -> Table:
        table = super().__getitem__(name)
        return (
            CommitFailingTable(**vars(table)) if name == self.failing_table else table
        )


def collect_tables(
    warehouse: Warehouse, table_names=WAREHOUSE_TABLES
) -> dict[str, list]:
    return {name: warehouse[name].read().drop("id").collect() for name in table_names}


@pytest.mark.parametrize("feed", [LISTINGS, AUCTIONS], ids=lambda feed: feed.name)
def test_load_resumed_after_crash_at_any_table_matches_uninterrupted_load(
    spark, odd_dir, tmp_path, run, feed
):
    landing_df = read_landing(spark, odd_dir, feed, run)

    def run_load(failing_table: str | None) -> dict[str, list]:
        warehouse = Warehouse(spark, str(tmp_path / str(failing_table)), odd_dir)
        if failing_table:
            with pytest.raises(ConnectionError):
                load_feed(
                    FailingWarehouse(spark, warehouse.path, odd_dir, failing_table),
                    feed,
                    landing_df,
                    run,
                )
            committed_tables = tuple(
                table for table in TARGET_TABLES[feed] if warehouse[table].folders()
            )
            assert (
                committed_tables
                == TARGET_TABLES[feed][: TARGET_TABLES[feed].index(failing_table)]
            )
        load_feed(warehouse, feed, landing_df, run)
        return collect_tables(warehouse, TARGET_TABLES[feed]) | {
            QUARANTINE: warehouse.quarantine(feed).read().collect()
        }

    baseline, *resumed = run_concurrently(
        spark, *[partial(run_load, table) for table in (None, *TARGET_TABLES[feed])]
    )
    for result in resumed:
        for table, rows in result.items():
            assert_same_rows(rows, baseline[table])


def test_incremental_load_matches_full_load_with_unique_view_ids(
    spark, odd_dir, warehouse, tmp_path, run
):
    landing_df = read_landing(spark, odd_dir, VIN_STATS, run)
    full_load = load_feed(
        Warehouse(spark, str(tmp_path / "whole"), odd_dir), VIN_STATS, landing_df, run
    )
    for predicate in ("batch_id < 300", "batch_id >= 300"):
        load_feed(warehouse, VIN_STATS, landing_df.filter(predicate), Run(run.time))

    views = warehouse["vehicle_views"]
    inserted_df = views.additions().drop("id")
    assert_same_rows(
        inserted_df.collect(),
        full_load["vehicle_views"].select(*inserted_df.columns).collect(),
    )
    assert views.read().select("id").dropna().distinct().count() == views.read().count()

    invalid_df = landing_df.join(
        find_invalid_values(landing_df, VIN_STATS.landing_types),
        "batch_id",
        "left_semi",
    )
    assert_same_rows(
        warehouse.quarantine(VIN_STATS).read().collect(), invalid_df.collect()
    )


def test_resuming_run_with_different_input_raises(spark, odd_dir, warehouse, run):
    landing_df = read_landing(spark, odd_dir, LISTINGS, run)
    load_feed(
        warehouse,
        LISTINGS,
        landing_df.filter("vehiclemake != 'Newco'"),
        run,
        ["car_make"],
    )
    with pytest.raises(ValueError, match="use a new run name"):
        load_feed(warehouse, LISTINGS, landing_df, run, ["vehicles"])
    assert not warehouse["car_model"].folders() and not warehouse["vehicles"].folders()


def test_load_prunes_existing_views_by_date(spark, tmp_path):
    def make_landing_df(day: str):
        staged_df = spark.range(3).selectExpr(
            "id AS row_id",
            "1L AS batch_id",
            f"'{day}' AS report_date",
            "string(id) AS vin",
            "'1' vdps",
            "'2' srps",
        )
        return to_landing(staged_df, VIN_STATS, Run())

    warehouse = Warehouse(spark, str(tmp_path))
    for day in ("2024-01-01", "2024-01-02"):
        load_feed(warehouse, VIN_STATS, make_landing_df(day), Run())
    candidates_df = get_candidate_views(
        warehouse["vehicle_views"],
        extract_views(make_landing_df("2024-01-02"), VIN_STATS),
        VIN_STATS,
    )
    assert len(candidates_df.collect()) == 3
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 3


def test_load_prunes_existing_auctions_by_date(spark, tmp_path):
    def make_auctions_df(*end_days: int):
        days_df = spark.range(9).filter(F.col("id").isin(*end_days))
        return days_df.selectExpr(
            "make_timestamp_ntz(2024, 1, id, 9, 0, 0) AS end_date"
        )

    auctions = Warehouse(spark, str(tmp_path))["auctions"]
    for day in (1, 2, 3):
        auctions.append(with_end_day(make_auctions_df(day)))
    assert (
        sum_scan_metric(
            get_candidate_auctions(auctions, make_auctions_df(1, 3)),
            "auctions",
            "numOutputRows",
        )
        == 2
    )


def test_load_rejects_target_table_of_another_feed(warehouse, run):
    with pytest.raises(ValueError, match="loads only vehicle_views"):
        load_feed(warehouse, VIN_STATS, None, run, ["odometer"])


def test_upsert_writes_only_changed_rows_and_is_idempotent(
    spark, odd_dir, warehouse, run
):
    views = warehouse["vehicle_views"]
    landing_df = filter_valid_batches(
        read_landing(spark, odd_dir, VIN_STATS, run), VIN_STATS.landing_types
    )
    expected = {row.id: row.asDict() for row in views.read().collect()}
    changes = upsert_views(views, landing_df, VIN_STATS).collect()
    for change in changes:
        if change.change_kind == "update":
            expected[change.id] |= {"vdp": change.vdp, "srp": change.srp}

    actual = {row.id: row.asDict() for row in views.read().collect()}
    assert {view_id: actual[view_id] for view_id in expected} == expected
    assert len(actual) - len(expected) == sum(
        change.change_kind == "insert" for change in changes
    )
    assert spark.read.parquet(*views.folders()).count() == len(changes)
    assert upsert_views(views, landing_df, VIN_STATS).isEmpty()


def test_enrichment_fills_only_nulls_and_is_idempotent(spark, odd_dir, warehouse, run):
    vehicles = warehouse["vehicles"]
    reports_df = read_staged(spark, odd_dir, AUCTIONS)
    before = {row.vin: row.asDict() for row in vehicles.read().collect()}
    enriched_df = fill_descriptions(vehicles, reports_df, run).drop("columns_filled")
    enriched_by_vin = {row.vin: row.asDict() for row in enriched_df.collect()}
    assert {
        row.vin: row.asDict() for row in vehicles.read().collect()
    } == before | enriched_by_vin
    for vin, row in enriched_by_vin.items():
        assert {
            name
            for name, value in before[vin].items()
            if value not in (None, row[name])
        } == {"date_updated"}
    assert spark.read.parquet(*vehicles.folders()).count() == len(enriched_by_vin)
    assert fill_descriptions(vehicles, reports_df, run).isEmpty()


def test_inventory_merge_is_independent_of_batch_order(spark, odd_dir, tmp_path):
    inventory = inventory_table(spark, str(tmp_path))
    staged_df = read_staged(spark, odd_dir, LISTINGS)
    for remainder in (2, 0, 1, 2):
        merge_inventory(inventory, staged_df.filter(F.col("row_id") % 3 == remainder))
    assert_same_rows(
        get_active_ads(inventory).collect(),
        run_sql(odd_dir, CURRENT_INVENTORY_UPSERT)[1],
    )
    assert inventory.latest().isEmpty(), "a replayed delivery changes no ad"
