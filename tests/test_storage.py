from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from feedhouse.storage.filesystem import Location, ManagedFolder
from feedhouse.storage.layout import (
    DEALER_FOLDER,
    prepare_partitioned_write,
    compute_salt_buckets,
)
from feedhouse.storage.scratch import materialize, get_shared_root, temporary_tables
from feedhouse.storage.table import Table
from feedhouse.warehouse.history import files_per_dealer
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(3))
    failing_df = spark.range(100, numPartitions=20).selectExpr(
        "IF(id < 99, id, raise_error('disk gone')) AS id"
    )
    with pytest.raises(Exception, match="disk gone"):
        write(table, failing_df)
    assert table.read().count() == 3
    table.append(spark.range(1))
    assert table.read().count() == 4


def test_table_can_be_overwritten_from_its_own_snapshot(spark, table):
    table.append(spark.range(5))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 2"))
    table.append(spark.range(1))
    assert_same_rows(table.read().collect(), [(3,), (4,), (0,)])
    assert snapshot_df.count() == 5
    assert len(table.superseded()) == 1 and len(table.folders()) == 2


def test_labelled_append_is_idempotent_and_visible_only_after_commit(spark, table):
    table.draft_once("run-1.feed", lambda: spark.range(9))
    assert not table.exists() and not table.superseded()
    table.append_once("run-1.feed", lambda: spark.range(2))
    assert spark.read.parquet(*table.superseded()).count() == 9
    assert (
        table.append_once("run-1.feed", lambda: pytest.fail("computed again")).count()
        == 2
    )
    with pytest.raises(ValueError, match="label"):
        table.append_once("../elsewhere", lambda: spark.range(1))


def test_label_is_ignored_if_job_fails_before_commit(spark, table, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "move_to", raise_connection_error)
        table.append_once("first", lambda: spark.range(9))
    table.append_once("second", lambda: spark.range(1))
    assert not table.has_write("first")
    table.append_once("first", lambda: spark.range(2))
    assert table.read().count() == 3


def test_read_avoids_filesystem_call_per_past_write(spark, table, monkeypatch):
    for write_id in range(21):
        table.append_once(str(write_id), lambda: spark.range(1, numPartitions=1))
    init_calls, original_init = [], Location.__init__
    monkeypatch.setattr(
        Location, "__init__", lambda *args: init_calls.append(1) or original_init(*args)
    )
    assert table.read().count() == 21
    assert len(init_calls) <= 11


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    spark.range(100).selectExpr("id", "'seed' AS value").write.parquet(
        str(tmp_path / "seed")
    )
    schema = {"id": "bigint", "value": "string"}
    table = Table(
        spark, str(tmp_path / "table"), schema, str(tmp_path / "seed"), key=["id"]
    )
    table.append(spark.sql("SELECT 100 AS id, 'appended' AS value"))
    table.upsert(
        spark.sql("SELECT explode(array(1, 2, 100, 101)) AS id, 'first' AS value")
    )
    snapshot_df = table.read()
    table.upsert(spark.sql("SELECT 2 AS id, 'second' AS value"))
    expected = dict.fromkeys(range(100), "seed") | dict.fromkeys(
        (1, 2, 100, 101), "first"
    )
    assert_same_rows(snapshot_df.collect(), expected.items())
    assert_same_rows(table.read().collect(), (expected | {2: "second"}).items())
    assert table.latest().collect() == [(2, "second")]


def test_seeded_table_resolves_schema_columns_by_name(spark, tmp_path):
    spark.sql("SELECT 'old' AS vin, 1L AS reading").write.parquet(
        str(tmp_path / "seed")
    )
    table = Table(
        spark,
        str(tmp_path / "table"),
        {"vin": "string", "reading": "bigint"},
        str(tmp_path / "seed"),
    )
    assert table.append(spark.sql("SELECT 7 AS batch_id, 'new' AS vin")).collect() == [
        (7, "new", None)
    ]
    assert_same_rows(table.read().collect(), [("old", 1), ("new", None)])
    assert table.additions().collect() == [("new", None)]


def test_table_without_declared_schema_supports_schema_evolution(spark, table):
    table.append(spark.sql("SELECT 'a' AS vin"))
    table.append(spark.sql("SELECT 'x' AS `new.field`, 'b' AS vin"))
    assert_same_rows(table.read().collect(), [("a", None), ("b", "x")])


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with pytest.raises(RuntimeError, match="stopped"), temporary_tables(spark):
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise RuntimeError("stopped")
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    def make_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_root(make_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session("yarn"))


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_partitions_by_dealer_and_splits_large_dealers_across_files(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id AS row_id", "IF(id < 10000, '007', string(id % 1200)) AS dealer_id"
    )
    salt_buckets = compute_salt_buckets(
        df.groupBy("dealer_id").count(), smallest_share=100
    )
    table = Table(spark, str(tmp_path / "table"), partition_by=DEALER_FOLDER)
    written_df = table.append(prepare_partitioned_write(df, salt_buckets))

    assert_same_rows(
        written_df.collect(), [(*row, row.dealer_id) for row in df.collect()]
    )
    file_counts = {
        row.dealer_id: row.files for row in files_per_dealer(written_df).collect()
    }
    assert file_counts.pop("007") > 4 and list(file_counts.values()) == [1] * 1200


def test_partitioned_table_matches_spark_layout_with_one_file_per_partition(
    spark, tmp_path
):
    keys = ["007", "7", "a/b=c", "100%", " x:y ", "[*]", "", None]
    df = spark.createDataFrame(
        [(key, [key]) for key in keys * 2], "key string, `a.b` array<string>"
    ).coalesce(1)
    df.write.partitionBy("key").parquet(str(tmp_path / "plain"))
    table = Table(spark, str(tmp_path / "table"), partition_by="key")
    assert_same_rows(
        table.append(df).collect(), [(key or None, [key]) for key in keys * 2]
    )
    folders = [file.parent.name for file in Path(table.folders()[0]).glob("*/*")]
    assert sorted(folders) == sorted(
        folder.name for folder in tmp_path.glob("plain/key=*")
    )


def test_task_retry_during_partitioned_write_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def flaky_escape(_, key):
        if key == "2" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return key

    monkeypatch.setattr(
        "feedhouse.storage.small_files._ESCAPED", SimpleNamespace(sub=flaky_escape)
    )
    df = spark.range(25_000, numPartitions=1).selectExpr("id", "string(id % 3) AS key")
    assert_same_rows(
        Table(spark, str(tmp_path), partition_by="key").append(df).collect(),
        df.collect(),
    )
