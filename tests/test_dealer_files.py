"""Tests for staging data partitioned by dealer, which produces many small files and a few large ones."""

import json
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

from pyspark import TaskContext
from pyspark.sql import functions as F

from feedhouse.plans.ingest import extract_listing_metrics
from feedhouse.session import with_defaults
from feedhouse.sources.delimited import read_dealer_files, stage_rows
from feedhouse.storage import table
from tests.compare import assert_same_rows
from tests.odd_tables import TEXTS, write_tables

ROW_SCHEMA = "a string, row_id long, dealer_id string, b string"


def generate_edge_case_rows(count: int) -> list[tuple]:
    """Generate synthetic rows with edge-case strings and dealer IDs, and duplicate or null row IDs."""
    choice = random.Random(1).choice
    dealers = ["007"] * 20 + ["7", "a/b=c", "100%", " x:y ", "shared", "", None]
    return [
        (choice(TEXTS), choice([1, 2, None]), choice(dealers), choice(TEXTS))
        for _ in range(count)
    ]


def lines_by_folder(staged_table: table.Table) -> dict[str, list[list[bytes]]]:
    """Map each dealer partition to its CSV files, each represented as a header followed by sorted data lines."""
    files_by_dealer = defaultdict(list)
    for file in sorted(Path(staged_table.folders()[0]).glob("*/part-*.csv")):
        header, *lines = file.read_bytes().splitlines(keepends=True)
        files_by_dealer[file.parent.name.partition("=")[2]].append(
            [header, *sorted(lines)]
        )
    return files_by_dealer


def test_listing_extract_partition_count_is_bounded_with_many_dealers(spark, tmp_path):
    body = json.dumps(
        {
            "TotalMetricsResult": {
                "vehicleDetailsResult": [{"vehicleInfo": {"vin": "A"}}]
            }
        }
    )
    request = {"feed": "listings", "request_date": date(2024, 1, 9), "body": body}
    parallelism = spark.sparkContext.defaultParallelism
    dealers = range(100 * parallelism)
    pages = [
        request
        | {
            "page_id": 2 * n + page,
            "batch_id": n,
            "dealer_id": str(n),
            "page": page,
            "status": status,
        }
        for n in dealers
        for page, status in ((1, 200), (2, 404))
    ]
    extract_df = extract_listing_metrics(
        spark, write_tables(tmp_path, feed_pages=pages)
    )
    assert extract_df.rdd.getNumPartitions() <= parallelism + 1
    assert_same_rows(
        extract_df.select("dealer_id", "vin").collect(),
        [(str(n), "A") for n in dealers],
    )


def test_edge_case_values_round_trip_in_files_larger_than_read_buffer(spark, tmp_path):
    rows = generate_edge_case_rows(60_000)
    staged_table = stage_rows(
        spark.createDataFrame(rows, ROW_SCHEMA), str(tmp_path), ",", per_dealer=True
    )
    assert_same_rows(
        read_dealer_files(staged_table).collect(),
        [[value or None for value in row] for row in rows],
    )


def test_empty_input_writes_no_files_and_reads_back_empty(spark, tmp_path):
    df = spark.createDataFrame([], ROW_SCHEMA)
    staged_df = read_dealer_files(stage_rows(df, str(tmp_path), ",", per_dealer=True))
    assert staged_df.dtypes == df.dtypes and staged_df.isEmpty()
    assert not list(tmp_path.rglob("*.csv"))


def test_small_file_writer_matches_spark_writer_without_extra_files(
    spark, tmp_path, monkeypatch
):
    # Synthetic edge-case field names.
    names = ["late.field", "a,b", 'say "hi"', " padded ", "é", "A", "", "two\nlines"]
    extras = F.transform(
        F.lit(names),
        lambda name: F.struct(
            name.alias("field_name"), F.col("b").alias("field_value")
        ),
    )
    df = spark.createDataFrame(generate_edge_case_rows(3000), ROW_SCHEMA).withColumn(
        "extras", F.when(F.isnotnull("row_id"), extras)
    )
    staged_table = stage_rows(df, str(tmp_path / "tasks"), ",", per_dealer=True)
    assert (
        len(list(Path(staged_table.folders()[0]).glob("*/*")))
        == sum(map(len, lines_by_folder(staged_table).values()))
        > 0
    )

    def create_table_with_spark_writer(*args, **kwargs):
        return replace(table.Table(*args, **kwargs), small_delimited=False)

    monkeypatch.setattr(
        "feedhouse.sources.delimited.Table", create_table_with_spark_writer
    )
    assert lines_by_folder(staged_table) == lines_by_folder(
        stage_rows(df, str(tmp_path / "plain"), ",", per_dealer=True)
    )


def test_files_roll_over_at_row_limit_and_task_retry_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    seen_keys = []

    def flaky_escape(_, key):
        seen_keys.append(key)
        if len(seen_keys) == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return key

    monkeypatch.setattr(
        "feedhouse.storage.small_files._ESCAPED", SimpleNamespace(sub=flaky_escape)
    )
    monkeypatch.setattr("feedhouse.sources.delimited._ROWS_PER_FILE", 12_000)
    df = spark.range(25_000).selectExpr("24999 - id AS row_id", "'007' AS dealer_id")
    files = lines_by_folder(stage_rows(df, str(tmp_path), ",", per_dealer=True))["007"]
    assert [(file[0], len(file) - 1) for file in files] == [
        (b"row_id,dealer_id\n", n) for n in (12_000, 12_000, 1000)
    ]
    assert {line for file in files for line in file[1:]} == {
        b"%d,007\n" % n for n in range(25_000)
    }


def test_wide_schema_falls_back_to_spark_writer(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(table, "write_delimited")
    extras = "array(struct('f' || id AS field_name, 'x' AS field_value)) AS extras"
    df = spark.range(200).selectExpr(
        "id AS row_id", "string(id % 2) AS dealer_id", extras
    )
    ((header, *lines),) = lines_by_folder(
        stage_rows(df, str(tmp_path), ",", per_dealer=True)
    )["0"]
    assert len(lines) == 100 and {line.count(b",") for line in (header, *lines)} == {
        201
    }


def test_with_defaults_preserves_session_config_and_unsets_defaults_on_exit(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(explicit_key, "1m")
    with with_defaults(session, {explicit_key: "2m", unset_key: "3m"}):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "1m",
            "3m",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "1m",
        None,
    )
