"""Read and stage partner stock lists: delimited files that vary in delimiter, columns and record length.

Spark's CSV reader requires one delimiter and column count for all files, and pads or truncates records to fit. Here
each task streams its files instead and emits one row per record, so memory use stays low regardless of file size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import sanitize_text
from feedhouse.schemas import to_ddl, string_columns
from feedhouse.session import shuffle_partitions
from feedhouse.sources.file_access import read_file_records
from feedhouse.storage.filesystem import Location
from feedhouse.storage.small_files import list_partition_files
from feedhouse.storage.table import Table

SOURCE_ENCODING = "ISO-8859-1"
STAGED_DELIMITER = "^"

_RECORDS_PER_BATCH = 4096


def _read_records(files: DataFrame, encoding: str) -> DataFrame:
    """Expand each row of ``files`` into one row per record, adding a zero-based ``record_no`` and its ``cells``."""

    def read_partition(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_batch in file_batches:
            for file_index, file in enumerate(
                file_batch.select(["path", "field_delimiter"]).to_pylist()
            ):
                records = read_file_records(
                    file["path"], encoding, file["field_delimiter"]
                )
                for batch_index, batch in enumerate(
                    batched(records, _RECORDS_PER_BATCH)
                ):
                    record_numbers = (
                        np.arange(len(batch), dtype=np.int32)
                        + batch_index * _RECORDS_PER_BATCH
                    )
                    rows = file_batch.take(
                        np.full(len(batch), file_index)
                    ).append_column("record_no", pa.array(record_numbers))
                    yield rows.append_column(
                        "cells", pa.array(batch, pa.list_(pa.string()))
                    )

    repartitioned = files.repartition(shuffle_partitions(files.sparkSession), "path")
    return repartitioned.mapInArrow(
        read_partition,
        to_ddl(dict(files.dtypes) | {"record_no": "int", "cells": "array<string>"}),
    )


def convert_files(files: DataFrame, delimiter: str = STAGED_DELIMITER) -> DataFrame:
    """Decode the listed drop-folder files into records sanitized for ``delimiter``. The header is record 0."""
    sanitized_cells = F.transform("cells", lambda cell: sanitize_text(cell, delimiter))
    return _read_records(files, SOURCE_ENCODING).withColumn("cells", sanitized_cells)


def _quote(cell: Column) -> Column:
    quoted_cell = F.concat(
        F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(cell.contains('"'), quoted_cell).otherwise(cell)


@dataclass(frozen=True)
class StagedStockLists:
    """Stock lists staged under ``path`` as standard UTF-8 CSV, with one partition directory per source file.

    Each directory is named with a file name prefix and a hash. The ``names`` table maps it to the full file name.
    """

    spark: SparkSession
    path: str
    delimiter: str = STAGED_DELIMITER

    @property
    def texts(self) -> Table:
        schema = string_columns("text", "file")
        return Table(
            self.spark,
            self.path,
            schema,
            partition_by="file",
            file_format="text",
            sets_aside=True,
        )

    @property
    def names(self) -> Table:
        return Table(
            self.spark, f"{self.path}/_names", string_columns("file", "file_name")
        )

    def replace(self, files: DataFrame) -> None:
        """Convert the listed drop-folder files, replacing all previously staged files."""
        self.texts.replace(self._lines(files), read_back=False)

    def append_once(self, label: str, files: DataFrame) -> None:
        """Convert and append files idempotently, skipping the write if ``label`` has already been written."""
        self.texts.append_once(label, lambda: self._lines(files), read_back=False)

    def read(self) -> DataFrame:
        """Return the ``file_name``, ``record_no`` and ``cells`` of every staged record."""
        uris = [Location(self.spark, folder).uri for folder in self.texts.folders()]
        files = list_partition_files(self.spark, uris).select(
            "path",
            F.regexp_extract("path", "/file=([^/]*)/[^/]*$", 1).alias("file"),
            F.lit(self.delimiter).alias("field_delimiter"),
        )
        # Use a sort-merge join: both sides grow with the file count, but the planner estimates the listing as tiny.
        named_files = files.join(
            self.names.read().distinct().hint("merge"), "file"
        ).drop("file")
        return _read_records(named_files, "UTF-8").select(
            "file_name", "record_no", "cells"
        )

    def _lines(self, files: DataFrame) -> DataFrame:
        name_prefix = F.regexp_replace(F.substring("file_name", 1, 40), r"[^\w.-]", "_")
        named_files = self.names.append(
            files.withColumn("file", F.concat_ws("-", name_prefix, F.md5("path")))
        )
        csv_line = F.array_join(F.transform("cells", _quote), self.delimiter)
        lines = convert_files(named_files, self.delimiter).withColumn(
            "text", F.regexp_replace(csv_line, r"\A\z", '""')
        )
        return (
            lines.select("text", "file", "record_no")
            .sortWithinPartitions("file", "record_no")
            .drop("record_no")
        )
