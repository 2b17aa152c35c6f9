"""Tests for staged files, landing tables and drop folders. Stock lists are checked against Python's CSV reader."""

import csv
import io
import os
import re
from collections import Counter
from datetime import datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from feedhouse.feeds import VIN_STATS
from feedhouse.plans.histories import merge_dropped_history
from feedhouse.plans.ingest import file_manifest, ingest_dropped_files
from feedhouse.sources.delimited import FILE_NAME, RECORD_NO, read_delimited, stage_rows
from feedhouse.storage.table import Table
from feedhouse.warehouse.landing import land_files
from tests.compare import assert_same_rows
from tests.odd_tables import TEXTS, write_tables


def parse(text: str, delimiter: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=None), delimiter=delimiter)
        if record
    ]


@pytest.fixture(scope="module")
def stock_lists(odd_rows) -> dict[str, list[list[str]]]:
    """Return the sanitized records of each non-empty dropped file, keyed by file name, oldest file first."""
    records_by_file = {}
    for file in sorted(
        odd_rows["dropped_files"],
        key=lambda file: (file["modified_at"], file["file_name"]),
    ):
        records = parse(file["content"].decode("iso-8859-1"), file["field_delimiter"])
        sanitized = [
            [re.sub(r"\\[nr]?|\n", " ", field).replace("^", "_") for field in fields]
            for fields in records
        ]
        if sanitized:
            records_by_file[file["file_name"]] = sanitized
    return records_by_file


@pytest.mark.parametrize("per_dealer", [False, True])
def test_staged_values_round_trip(spark, tmp_path, per_dealer):
    texts = [*TEXTS, "\r", "\n", '\\"', "nul\0", "long " * 5000]
    rows = [(text, n, "007", text) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, ["a", "row_id", "dealer_id", "b"])
    stage_rows(df.limit(1), str(tmp_path), ",", per_dealer)
    staged_table = stage_rows(df, str(tmp_path), ",", per_dealer)
    expected = [(text or None, "007", text or None) for text in texts]
    assert_same_rows(
        staged_table.read().select("a", "dealer_id", "b").collect(), expected
    )
    assert_same_rows(
        read_delimited(spark, staged_table.folders(), ",").drop("row_id").collect(),
        expected,
    )
    assert spark.read.options(**staged_table.options).csv(str(tmp_path)).count() == len(
        texts
    )


def test_header_includes_extra_fields_from_all_rows(spark, tmp_path):
    rows = [
        (1, "A", []),
        (2, "B", [("late.field", "x"), ("VIN", "y"), ("two\nlines", "z")]),
    ]
    schema = "row_id long, vin string, extras array<struct<field_name:string,field_value:string>>"
    staged_df = stage_rows(
        spark.createDataFrame(rows, schema), str(tmp_path), ","
    ).read()
    assert staged_df.columns == [
        "row_id",
        "vin",
        "extra_VIN",
        "late.field",
        "two lines",
    ]
    assert_same_rows(
        staged_df.collect(), [(1, "A", None, None, None), (2, "B", "y", "x", "z")]
    )


def test_staging_supports_very_wide_schemas(spark, tmp_path):
    extras = "transform(sequence(0, 10000), n -> struct('f' || n AS field_name, string(n) AS field_value))"
    stage_rows(
        spark.range(1, numPartitions=1).selectExpr(
            "id AS row_id", f"{extras} AS extras"
        ),
        str(tmp_path),
        ",",
    )
    ((header, values),) = [
        parse(file.read_text(), ",") for file in tmp_path.glob("*/part-*")
    ]
    assert dict(zip(header, values, strict=True)) == {"row_id": "0"} | {
        f"f{n}": str(n) for n in range(10_001)
    }


def test_landing_resolves_columns_from_each_file_header(tmp_path, warehouse, run):
    (tmp_path / "one.csv").write_text(
        "row_id,batch_id,report_date,vin,vdps,srps\n1,5,2024-01-09,NA,01,\n"
    )
    (tmp_path / "two.csv").write_text(
        "SRPS,leads,vin,vdps,vin,report_date,batch_id,row_id\n7,0, b ,2,other,bad,5,2\n"
    )
    (tmp_path / "dos 1%.csv").write_bytes(
        b'row_id,batch_id,report_date,vin,vdps,srps\r\n3,5,,"a\nb",4,9\r\n'
    )
    paths = [
        str(tmp_path / name)
        for name in ("one.csv", "missing.csv", "two.csv", "dos 1%.csv")
    ]
    landing_df = land_files(warehouse.landing(VIN_STATS), paths, VIN_STATS, run)
    assert_same_rows(
        landing_df.select("row_id", "vin", "vdp", "srp", "date_occurred").collect(),
        [
            (1, "NA", "01", None, "2024-01-09"),
            (2, " b ", "2", "7", "bad"),
            (3, "a\nb", "4", "9", None),
        ],
    )


@pytest.mark.parametrize("delimiter", ["^", "\t"])
def test_large_file_is_split_across_tasks_only_if_records_are_preserved(
    spark, tmp_path, delimiter
):
    values = ["plain", "", '""', '"a|""b"""', " padded ", "é\\", "#x", "nul\0"]
    lines = [
        "n|note",
        *(f"{n}|{values[n % len(values)]}" for n in range(900)),
        "",
        "short",
        "long|1|2",
    ]
    unsplittable_lines = {
        "spanning": 'x|"two\nlines"',
        "stray": 'x|"5" wide',
        "blank": "  ",
        "return": "x|a\rb",
    }
    contents = {"unix [1]": "\n".join(lines), "dos": "\r\n".join([*lines, ""])}
    contents |= {
        name: "\n".join([*lines[:500], line, *lines[500:]])
        for name, line in unsplittable_lines.items()
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.replace("|", delimiter).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    def read_sorted_rows(**options):
        df = read_delimited(
            session, [str(tmp_path)], delimiter, with_origin=True, **options
        )
        rows = df.withColumn("task", F.spark_partition_id()).collect()
        return sorted(rows, key=lambda row: (row[FILE_NAME], row[RECORD_NO]))

    unsplit_rows = read_sorted_rows()
    split_rows = read_sorted_rows(split_bytes=3000)
    assert [row[:3] for row in split_rows] == [row[:3] for row in unsplit_rows]
    task_counts = Counter(
        unquote(file).rpartition("/")[2]
        for file, _ in {(row[FILE_NAME], row.task) for row in split_rows}
    )
    assert {name for name, count in task_counts.items() if count > 1} == {
        "unix [1]",
        "dos",
    }


def test_landing_skips_missing_files_and_raises_on_missing_columns(
    tmp_path, warehouse, run
):
    landing_table = warehouse.landing(VIN_STATS)
    assert (
        land_files(landing_table, [str(tmp_path / "missing.csv")], VIN_STATS, run)
        is None
    )
    (tmp_path / "whole.csv").write_text("row_id,batch_id,report_date,vin,vdps,srps\n")
    (tmp_path / "short.csv").write_text(
        "row_id,batch_id,report_date,vin,vdps\n1,5,2024-01-09,A,1\n"
    )
    with pytest.raises(ValueError, match="missing columns: srps"):
        land_files(
            landing_table,
            [str(tmp_path / "whole.csv"), str(tmp_path / "short.csv")],
            VIN_STATS,
            run,
        )
    assert not landing_table.exists()


def test_dropped_file_parsing_matches_csv_reader(spark, odd_dir, stock_lists):
    expected = [
        (name, *record)
        for name, records in stock_lists.items()
        for record in enumerate(records)
    ]
    assert_same_rows(ingest_dropped_files(spark, odd_dir).collect(), expected)


def test_ingest_and_manifest_handle_long_unicode_names_and_many_records(
    spark, tmp_path
):
    lines = {"é" * 300 + ".csv": ["vin"], "😀" * 255: list(map(str, range(10_000)))}
    contents = {name: "\n".join(records).encode() for name, records in lines.items()}
    metadata = {"modified_at": datetime(2024, 1, 9), "field_delimiter": ";"}
    files = [
        metadata | {"file_name": name, "content": content}
        for name, content in contents.items()
    ]
    data_dir = write_tables(tmp_path, dropped_files=files)
    expected = [
        (name, record_no, [value])
        for name, records in lines.items()
        for record_no, value in enumerate(records)
    ]
    assert_same_rows(ingest_dropped_files(spark, data_dir).collect(), expected)
    expected_manifest = [
        (name, len(content), metadata["modified_at"], name, "new")
        for name, content in contents.items()
    ]
    assert_same_rows(file_manifest(spark, data_dir).collect(), expected_manifest)


def test_stock_list_merge_removes_duplicates(spark, odd_dir, stock_lists):
    expected = {}
    for name, (header, *records) in stock_lists.items():
        for record_no, fields in enumerate(records, 1):
            fields_by_column = dict(reversed(list(zip(map(str.lower, header), fields))))
            values = {
                column: field
                for column, field in fields_by_column.items()
                if column and field
            }
            output_values = [
                values.get(column) for column in ("vin", "make", "model", "price")
            ]
            expected.setdefault(
                frozenset(values.items()),
                (name, record_no, *output_values, len(values)),
            )
    assert_same_rows(merge_dropped_history(spark, odd_dir).collect(), expected.values())
