"""Lossless reading and writing of staged files: UTF-8 delimited text with a header."""

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted
from feedhouse.operators.columns import first_index_by_name, stack
from feedhouse.operators.fields import collect_field_names, pivot_fields
from feedhouse.session import with_defaults
from feedhouse.sources.drop_folder import files_below, of_each_file
from feedhouse.sources.file_access import first_line
from feedhouse.storage.filesystem import Location, load_folders
from feedhouse.storage.layout import DEALER_FOLDER, prepare_partitioned_write
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import WRITE, Table

# Multiline CSV files are not splittable, so cap the size of each file.
_ROWS_PER_FILE = 1_000_000

# Wider rows use Spark's file writer: serializing one to a line would generate a method too large to compile.
_NARROW_COLUMNS = 64

# Above this size, it is worth an extra scan to check whether a file is splittable.
SPLIT_BYTES = 1 << 30

# Orders records within a file by the byte offset of their split, then by their row index within the task.
_ROW_POSITION_EXPR = f"CAST(_metadata.file_block_start AS decimal(19)) * {1 << 33} + monotonically_increasing_id() % {1 << 33}"

# Lineage columns for records from external files. These names cannot collide with a sanitized header.
FILE_NAME = "^file_name"
MODIFIED_AT = "^modified_at"
RECORD_NO = "^record_no"

# Spark's CSV parser preallocates space for a record's columns; allow this many beyond the header's width.
_MAX_EXTRA_COLUMNS = 20_000

# By default, each file adds a 4 MB open cost when Spark packs partitions and gets a million-character buffer.
_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.csv.parser.inputBufferSize": "32768",
}


def csv_options(delimiter: str, num_columns: int) -> dict[str, str]:
    """Return read/write options that preserve whitespace, quotes and line breaks, and treat empty cells as null."""
    return {
        "sep": delimiter,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxColumns": str(num_columns + _MAX_EXTRA_COLUMNS),
        "maxRecordsPerFile": str(_ROWS_PER_FILE),
    }


def _with_extra_columns(df: DataFrame, field_names: list[str]) -> DataFrame:
    """Pivot ``extras`` into columns, prefixing names that are empty, reserved or already in use."""
    base_columns = [name for name in df.columns if name != "extras"]
    used_names = {
        "",
        "row_id",
        "_metadata",
        DEALER_FOLDER,
        WRITE,
        *map(str.lower, base_columns),
    }
    column_by_field = {}
    for name in field_names:
        column = " ".join(name.splitlines())
        while column.lower() in used_names:
            column = f"extra_{column}"
        used_names.add(column.lower())
        column_by_field[name] = column
    return pivot_fields(
        df,
        list(map(quoted, base_columns)),
        "extras.field_name",
        "extras.field_value",
        column_by_field,
    )


def stage_rows(
    df: DataFrame, path: str, delimiter: str, per_dealer: bool = False
) -> Table:
    """Overwrite the staged files under ``path`` with the given feed rows and return the staged table.

    The header includes the extras of all rows. With ``per_dealer``, the output is partitioned by dealer. Previous
    files are moved aside so that reading the directory directly does not return duplicates.
    """
    output_df = prepare_partitioned_write(df) if per_dealer else df
    if "extras" in df.columns:
        output_df = _with_extra_columns(
            output_df, collect_field_names(df, "extras.field_name")
        )
    table = Table(
        df.sparkSession,
        path,
        partition_by=DEALER_FOLDER if per_dealer else None,
        file_format="csv",
        options=csv_options(delimiter, len(output_df.columns)),
        sets_aside=True,
        small_delimited=per_dealer and len(output_df.columns) <= _NARROW_COLUMNS,
    )
    table.replace(output_df, read_back=False)
    return table


def read_dealer_files(table: Table) -> DataFrame:
    """Read the per-dealer output of :func:`stage_rows`, opening each of its many, mostly small files only once.

    Files are packed into tasks by size, which keeps a large dealer's files in separate tasks. Spark decides this
    when the scan runs, so the result is materialized here while the small-file settings apply.
    """
    with with_defaults(table.spark, _SMALL_FILES_CONF):
        return materialize(table.read().drop(DEALER_FOLDER))


class _HeaderLayout(NamedTuple):
    """Line ending, column count and column positions of the files that share a header."""

    header: str
    line_end: str
    width: int
    places: dict[str, int]


def _parse_header(header: str, delimiter: str) -> _HeaderLayout:
    names = next(csv.reader([header], delimiter=delimiter))
    return _HeaderLayout(
        header,
        "\r\n" if header.endswith("\r") else "\n",
        len(names),
        first_index_by_name(names),
    )


class _ScanSpec(NamedTuple):
    """Read settings for a group of files. Each file is read by a single task unless ``in_splits`` is set."""

    line_end: str
    in_splits: bool = False


def _cells(
    spark: SparkSession,
    paths: list[str],
    delimiter: str,
    scan: _ScanSpec,
    num_columns: int,
) -> DataFrame:
    """Read the files into positional columns ``c0``, ``c1``, etc., plus each record's ``file`` and ``line``."""
    reader = spark.read.format("csv").schema(
        ", ".join(f"c{index} string" for index in range(num_columns))
    )
    reader = reader.options(**csv_options(delimiter, num_columns))
    reader = reader.options(
        lineSep=scan.line_end, multiLine=not scan.in_splits, recursiveFileLookup="true"
    )
    return load_folders(spark, reader, paths).selectExpr(
        "*", "_metadata.file_path AS file", f"{_ROW_POSITION_EXPR} AS line"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _find_unsplittable_files(
    spark: SparkSession, paths: list[str], delimiter: str, line_end: str
) -> set[str]:
    """Return the files containing a line that might parse differently in isolation.

    Such a line has an unclosed or misplaced quote, a different line ending, or only whitespace.
    """
    separator = f"\\x{{{ord(delimiter):x}}}"
    cell_pattern = rf'(?:"(?:[^"\r\n]++|"")*+"|[^"\r\n{separator}]*+)'
    record_pattern = (
        rf"\A(?![\x00-\x20]++\z){cell_pattern}(?:{separator}{cell_pattern})*+\z"
    )
    lines = load_folders(
        spark, spark.read.format("text").option("lineSep", line_end), paths
    )
    files = (
        lines.filter(~F.col("value").rlike(record_pattern))
        .select("_metadata.file_path")
        .distinct()
    )
    return {file for (file,) in files.collect()}


def _group_paths_by_scan(
    headers: DataFrame, delimiter: str, split_bytes: int
) -> dict[_ScanSpec, list[str]]:
    """Group glob-escaped paths by scan spec. Collecting is safe, as Spark keeps the file list on the driver anyway."""
    line_end = F.when(F.col("header").endswith("\r"), "\r\n").otherwise("\n")
    files = (
        headers.withColumns({"is_large": F.col("size") > split_bytes, "end": line_end})
        .drop("header")
        .collect()
    )
    unsplittable, scans = set(), defaultdict(list)
    for line_sep in {file.end for file in files if file.is_large}:
        large_paths = [
            _escape_glob(file.path)
            for file in files
            if file.is_large and file.end == line_sep
        ]
        unsplittable |= _find_unsplittable_files(
            headers.sparkSession, large_paths, delimiter, line_sep
        )
    for file in files:
        scans[
            _ScanSpec(file.end, file.is_large and file.file not in unsplittable)
        ].append(_escape_glob(file.path))
    return scans


def read_delimited(
    spark: SparkSession,
    paths: list[str],
    delimiter: str,
    required: Collection[str] = (),
    with_origin: bool = False,
    column_aliases: Mapping[str, str] | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame | None:
    """Recursively read the delimited files in ``paths`` as string columns named after their lowercased headers.

    By default, Spark maps every file to the first file's header by position. Here each file uses its own header,
    so columns may differ in order and number. For duplicate names, the first column is used. A column missing from
    a file is null, but raises an error if it is ``required`` and its alias in ``column_aliases`` is also missing.
    Nonexistent paths are skipped, and None is returned if no file has a header. ``with_origin`` adds ``FILE_NAME``
    and a ``RECORD_NO`` that increases monotonically within each file.

    Cells may span lines, so each file is normally read by one task. Files larger than ``split_bytes`` are scanned
    first and split across tasks if every line is a complete record. The records are the same either way.
    """
    paths = [path for path in paths if Location(spark, path).exists()]
    if not paths:
        return None
    files = files_below(spark, paths).selectExpr(
        "path", "_metadata.file_path AS file", "_metadata.file_size AS size"
    )
    headers = materialize(files.withColumn("header", of_each_file(first_line)))
    max_size_by_header = dict(headers.groupBy("header").max("size").collect())
    layouts = [
        _parse_header(header, delimiter) for header in sorted(max_size_by_header)
    ]
    accepted_names = {
        name: {name, (column_aliases or {}).get(name)} for name in required
    }
    missing = {
        name
        for layout in layouts
        for name in required
        if accepted_names[name].isdisjoint(layout.places)
    }
    if missing:
        raise ValueError(f"missing columns: {', '.join(sorted(missing))}")
    if not layouts:
        return None

    scans, width = {_ScanSpec(layout.line_end): paths for layout in layouts}, max(
        layout.width for layout in layouts
    )
    if len(scans) > 1 or max(max_size_by_header.values()) > split_bytes:
        scans = _group_paths_by_scan(headers, delimiter, split_bytes)
    records = stack(
        _cells(spark, scan_paths, delimiter, scan, width)
        for scan, scan_paths in scans.items()
    )
    if len(layouts) == 1:
        records = records.withColumn("layout", F.lit(1))
    else:
        layout_id_col = F.array_position(
            F.lit([layout.header for layout in layouts]), F.col("header")
        )
        records = records.join(
            headers.select("file", layout_id_col.alias("layout")), "file"
        )

    def build_column_expr(name: str) -> str:
        indexes = {
            layout_id: layout.places.get(name)
            for layout_id, layout in enumerate(layouts, 1)
        }
        cases = [
            f"WHEN {layout_id} THEN c{index}"
            for layout_id, index in indexes.items()
            if index is not None
        ]
        return f"CASE layout {' '.join(cases)} END AS {quoted(name)}"

    column_names = dict.fromkeys(name for layout in layouts for name in layout.places)
    lineage_exprs = (
        [f"file AS {quoted(FILE_NAME)}", f"line AS {quoted(RECORD_NO)}"]
        if with_origin
        else []
    )
    return records.selectExpr(*map(build_column_expr, column_names), *lineage_exprs)
