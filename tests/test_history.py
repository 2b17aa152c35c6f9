import json
from datetime import date

from feedhouse.feeds import LISTINGS, VIN_STATS
from feedhouse.plans.histories import compact_history, widen_history_columns
from feedhouse.plans.ingest import land_vin_stats
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.layout import DEALER_FOLDER, SHARED_FOLDER
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.warehouse.history import (
    compact,
    files_per_dealer,
    merge_history,
    filter_by_dealer_days,
)
from feedhouse.warehouse.store import Run
from tests.compare import assert_same_rows, sum_scan_metric, run_sql
from tests.odd_tables import write_tables

# Extra fields a vendor might add whose names collide with landing, lineage and helper columns.
CONFLICTING_FIELDS = """vdp srp date_occurred source position page_id dealer_folder _folder _lanes _cells _arriving
    _metadata @dealer @write @page_id""".split()


def stats(spark, *rows):
    columns = (
        "row_id long, dealer_id string, report_date string, vin string, vdps string"
    )
    return spark.createDataFrame(
        list(rows),
        f"{columns}, extras array<struct<field_name:string,field_value:string>>",
    )


def test_merge_keeps_existing_rows_and_evolves_schema(spark, warehouse):
    assert merge_history(warehouse, VIN_STATS, None, Run()) is None
    assert not warehouse.history(VIN_STATS).exists()

    first_df = stats(
        spark,
        (9, "007", "d1", "V1", "5", None),
        (10, "007", "d1", "V1", "9", []),
        (11, "007", None, None, "1", []),
    )
    second_df = stats(
        spark,
        (1, "007", "d1", "V1", "8", []),
        (2, "7", "d1", "V1", "6", []),
        (3, "007", "d2", "V1", "7", [("Leads", "2")]),
        (4, "007", None, None, "2", []),
    )
    for batch_df in (first_df, second_df):
        merge_history(warehouse, VIN_STATS, batch_df, Run())
    history_df = warehouse.history(VIN_STATS).read()
    assert {sql_type for _, sql_type in history_df.dtypes} == {"string"}
    assert_same_rows(
        history_df.select("dealer_id", "report_date", "vdps", "leads").collect(),
        [
            ("007", "d1", "5", None),
            ("007", None, "1", None),
            ("7", "d1", "6", None),
            ("007", "d2", "7", "2"),
        ],
    )
    assert merge_history(
        warehouse, VIN_STATS, first_df.union(second_df), Run()
    ).isEmpty()


def test_compaction_preserves_rows(spark, odd_dir, warehouse):
    staged_df = read_staged(spark, odd_dir, LISTINGS)
    history = warehouse.history(LISTINGS)
    for batch_df in (staged_df.filter("batch_id < 500"), staged_df):
        merge_history(warehouse, LISTINGS, batch_df, Run())
    before_df = history.read()
    compact(history)
    assert_same_rows(history.read().collect(), before_df.collect())
    assert (
        len(history.read().inputFiles())
        == before_df.select("dealer_id").distinct().count()
    )
    assert merge_history(warehouse, LISTINGS, staged_df, Run()).isEmpty()


def test_compaction_splits_shared_partition_by_dealer(spark, odd_dir, warehouse):
    history = warehouse.history(LISTINGS)
    merged_df = merge_history(
        warehouse, LISTINGS, read_staged(spark, odd_dir, LISTINGS), Run(), divide=False
    )
    assert merged_df.select(DEALER_FOLDER).distinct().collect() == [(SHARED_FOLDER,)]
    compact(history)
    assert_same_rows(
        history.read().collect(),
        merged_df.withColumn(DEALER_FOLDER, merged_df["dealer_id"]).collect(),
    )


def test_compaction_does_not_list_dealer_files_on_driver(spark, warehouse, monkeypatch):
    history = warehouse.history(VIN_STATS)
    for day, extras in {"d1": [], "d2": [("a.b", "2")]}.items():
        batch_df = stats(
            spark,
            *[
                (1, dealer_id, day, "V1", "5", extras)
                for dealer_id in ("007", "a/%41", None)
            ],
        )
        merge_history(warehouse, VIN_STATS, batch_df, Run())
    before_df = history.read()
    with monkeypatch.context() as patch:
        scanned_paths, scan = [], Table._scan_with_folder
        patch.setattr(
            Table,
            "_scan_with_folder",
            lambda table, *args: scanned_paths.append(table.path) or scan(table, *args),
        )
        assert_same_rows(
            compact(history).collect(), [("007", 2, 2), ("a/%41", 2, 2), (None, 2, 2)]
        )
    assert history.path not in scanned_paths
    assert_same_rows(history.read().to(before_df.schema).collect(), before_df.collect())


def test_compaction_handles_empty_history(spark, empty_dir):
    assert compact_history(spark, empty_dir).collect() == []


def test_compaction_report_covers_every_dealer(spark, odd_dir):
    report = compact_history(spark, odd_dir).collect()
    _, expected = run_sql(
        odd_dir,
        """SELECT dealer_id, count(*), count(nullif(vin, '')), count(DISTINCT batch_id), min(row_id), max(row_id),
            count(DISTINCT date_trunc('week', staged_at)), 1 FROM staged_listings GROUP BY dealer_id""",
    )
    assert_same_rows(report, expected)


def test_conflicting_extra_fields_are_added_to_history_but_not_landing(spark, tmp_path):
    extras = [{"field_name": name, "field_value": "x"} for name in CONFLICTING_FIELDS]
    row = {
        "row_id": 1,
        "batch_id": 2,
        "dealer_id": "007",
        "report_date": "2024-01-09",
        "vdps": "3",
        "extras": extras,
    }
    data_dir = write_tables(
        tmp_path, staged_vin_stats=[row | {"staged_at": Run().time}]
    )
    new_columns_df = widen_history_columns(spark, data_dir)
    assert_same_rows(
        new_columns_df.collect(), [("007", name, 1, 1) for name in CONFLICTING_FIELDS]
    )
    expected_landing = [
        (1, "3", None, "vin_stats", None, "2024-01-09", "2024-02-01 00:00:00")
    ]
    assert land_vin_stats(spark, data_dir).collect() == expected_landing


def test_merge_scans_only_matching_dealer_days_and_shuffles_once(
    spark, warehouse, monkeypatch
):
    plans, original_draft = [], Table._draft

    def spy_draft(table, kind, label, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_draft(table, kind, label, df)

    monkeypatch.setattr(Table, "_draft", spy_draft)
    for day in ("d1", "d2"):
        batch_df = stats(
            spark, *[(n, str(n % 5), day, str(n), "1", None) for n in range(20)]
        ).drop("extras")
        merge_history(warehouse, VIN_STATS, batch_df, Run())
    assert plans[-1].count(" Exchange ") == plans[-1].count(" Sort ") == 1

    dealer_day_df = materialize(
        spark.sql("SELECT '3' AS dealer_id, 'd2' AS report_date, 1 AS count")
    )
    for metric, expected in {"numFiles": 2, "numOutputRows": 4}.items():
        candidates_df = filter_by_dealer_days(
            warehouse.history(VIN_STATS).read(), dealer_day_df
        )
        assert sum_scan_metric(candidates_df, "history", metric) == expected


def test_large_dealer_with_skewed_key_is_split_and_deduplicated(spark, warehouse):
    batch_df = spark.range(240_000).selectExpr(
        "id AS row_id",
        "IF(id < 10, '1', '007') AS dealer_id",
        "'d1' AS report_date",
        "string(id * (id % 2)) AS vin",
    )
    merge_history(warehouse, VIN_STATS, batch_df.filter("row_id < 1000"), Run())
    inserted_df = merge_history(warehouse, VIN_STATS, batch_df, Run())
    assert files_per_dealer(inserted_df).collect() == [("007", 119_500, 3)]
