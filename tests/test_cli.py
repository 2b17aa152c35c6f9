import json

from feedhouse.cli import main
from feedhouse.feeds import VIN_STATS
from feedhouse.plans.directory import all_jobs
from feedhouse.plans.loads_sql import LOAD_VIN_STATS_VIEWS
from feedhouse.sources.tables import read_table
from feedhouse.storage.table import Table
from feedhouse.warehouse.store import Warehouse
from tests.compare import assert_same_rows, run_sql


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_jobs())
    assert all(len(line.split()) > 5 for line in lines)


def test_warehouse_commands_run_end_to_end(spark, small_dir, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), small_dir)
    warehouse_args = ["--warehouse", warehouse.path, "--seed", small_dir]
    for _ in range(2):
        main(
            [
                "load",
                small_dir,
                *warehouse_args,
                "--run-name",
                "backfill",
                "--feeds",
                "vin_stats",
            ]
        )
    backfill_count = warehouse["vehicle_views"].additions().count()
    assert backfill_count == len(run_sql(small_dir, LOAD_VIN_STATS_VIEWS)[1])

    main(
        [
            "sync",
            f"{small_dir}/feed_pages.parquet",
            *warehouse_args,
            "--feeds",
            "vin_stats",
        ]
    )
    assert warehouse["vehicle_views"].additions().count() > backfill_count

    capsys.readouterr()
    views = warehouse["vehicle_views"].read().collect()
    dirs_to_compact = (
        warehouse.history(VIN_STATS).folders() + warehouse["vehicle_views"].folders()
    )
    main(["tidy", *warehouse_args])
    assert capsys.readouterr().out.split() == dirs_to_compact != []
    assert_same_rows(warehouse["vehicle_views"].read().collect(), views)

    main(["deduplicate", *warehouse_args])
    assert warehouse["vehicle_views"].read().count() < len(views)

    main(["snapshot", str(tmp_path / "tables"), *warehouse_args])
    snapshot_df = read_table(spark, str(tmp_path / "tables"), "vehicle_views")
    assert snapshot_df.count() == warehouse["vehicle_views"].read().count()
    main(
        [
            "job",
            "views_rollup",
            str(tmp_path / "tables"),
            "--output",
            str(tmp_path / "rollup"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "rollup")).isEmpty()


def test_follow_ingests_inbox_once_and_quarantine_release_succeeds(
    spark, small_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), small_dir)
    inbox = str(tmp_path / "inbox")
    warehouse_args = ["--warehouse", warehouse.path, "--seed", small_dir]
    read_table(spark, small_dir, "staged_vin_stats").write.parquet(inbox)
    for _ in range(2):
        main(["follow", "vin_stats", inbox, *warehouse_args])
    assert warehouse["vehicle_views"].additions().count() == len(
        run_sql(small_dir, LOAD_VIN_STATS_VIEWS)[1]
    )
    assert len(warehouse.history(VIN_STATS).folders()) == 1

    main(["release", *warehouse_args])
    assert warehouse.batch_log(VIN_STATS).exists()
