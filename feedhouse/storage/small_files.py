"""Readers and writers for partitioned tables whose files are so small that per-file overhead dominates.

On a mounted file system, Hadoop forks a process to set permissions on every file, checksum file and directory,
then renames them into place one at a time. Here Spark still partitions and sorts the rows, but each task does
its own file I/O through Arrow.
"""

import csv
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse.functions.text import quoted
from feedhouse.schemas import Schema, to_ddl
from feedhouse.session import shuffle_partitions
from feedhouse.sources.file_access import resolve_filesystem

# Match how Spark encodes partition values in directory names.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FILE = "@file"

_ROWS_PER_BATCH = 8192


def write_partitions(
    df: DataFrame, uri: str, partition_col: str, file_format: str
) -> None:
    """Write Parquet or text files like ``df.write.partitionBy(partition_col)``.

    The partition column must be a string, and the target directory must have no readers yet. Each file is written
    atomically and named after its task. A retried task overwrites its files, so it must receive the same rows.
    """
    filesystem, root = resolve_filesystem(uri)
    filesystem.create_dir(root)
    arrow_schema = to_arrow_schema(df.drop(partition_col).schema)
    key_index = df.columns.index(partition_col)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch.column(key_index))
            start = 0
            data_batch = pa.RecordBatch.from_arrays(
                batch.remove_column(key_index).columns, schema=arrow_schema
            )
            for key, end in zip(
                key_runs.values.to_pylist(), key_runs.run_ends.to_pylist(), strict=True
            ):
                yield key or _HIVE_DEFAULT_PARTITION, data_batch.slice(
                    start, end - start
                )
                start = end

    def write_parquet(sink: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        with pq.ParquetWriter(sink, arrow_schema, store_schema=False) as writer:
            for batch in batches:
                writer.write_batch(batch)

    def write_text(sink: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
        for (lines,) in (batch.columns for batch in batches):
            sink.write(
                "".join(f"{line or ''}\n" for line in lines.to_pylist()).encode()
            )

    extension, write_file = {
        "parquet": ("parquet", write_parquet),
        "text": ("txt", write_text),
    }[file_format]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.{extension}"
        temp_name = f".{uuid4().hex}"
        for key, group in groupby(split_by_key(batches), itemgetter(0)):
            folder = f"{root}/{partition_col}={_ESCAPED.sub(lambda match: f'%{ord(match[0]):02X}', key)}"
            filesystem.create_dir(folder, recursive=False)
            with filesystem.open_output_stream(
                f"{folder}/{temp_name}", compression=None, buffer_size=1 << 16
            ) as sink:
                write_file(sink, map(itemgetter(1), group))
            filesystem.move(f"{folder}/{temp_name}", f"{folder}/{file_name}")
        yield from ()

    sorted_df = df.sortWithinPartitions(quoted(partition_col)).toDF(
        *(f"c{i}" for i in range(len(df.columns)))
    )
    sorted_df.mapInArrow(write_batches, "file string").write.format("noop").mode(
        "append"
    ).save()


def write_delimited(
    df: DataFrame, uri: str, partition_col: str, options: Mapping[str, str]
) -> None:
    """Write UTF-8 delimited files with a header, like :func:`write_partitions`, using Spark CSV writer ``options``.

    Spark serializes the lines. They are sorted so that a retried task splits a large partition into the same files.
    """
    filesystem, root = resolve_filesystem(uri)
    filesystem.create_dir(root)
    columns = df.drop(partition_col).columns
    line_sep = options["lineSep"]
    rows_per_file = int(options["maxRecordsPerFile"])
    header = io.StringIO()
    csv.writer(header, delimiter=options["sep"], lineterminator=line_sep).writerow(
        columns
    )

    def split_into_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, Iterator[bytes]]]:
        keyed_lines = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, group in groupby(keyed_lines, itemgetter(0)):
            lines = map(itemgetter(1), group)
            for first_line in lines:
                yield key or _HIVE_DEFAULT_PARTITION, chain(
                    [header.getvalue().encode(), first_line],
                    islice(lines, rows_per_file - 1),
                )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        temp_name = f".{uuid4().hex}"
        for file_index, (key, lines) in enumerate(split_into_files(batches)):
            folder = f"{root}/{partition_col}={_ESCAPED.sub(lambda match: f'%{ord(match[0]):02X}', key)}"
            filesystem.create_dir(folder, recursive=False)
            with filesystem.open_output_stream(
                f"{folder}/{temp_name}", compression=None, buffer_size=1 << 16
            ) as sink:
                sink.writelines(filter(None, lines))
            filesystem.move(
                f"{folder}/{temp_name}",
                f"{folder}/part-{partition_id:05d}-{file_index:05d}.csv",
            )
        yield from ()

    csv_line = F.to_csv(F.expr(f"struct({', '.join(map(quoted, columns))})"), options)
    lines_df = df.select(
        quoted(partition_col), F.concat(csv_line, F.lit(line_sep)).cast("binary")
    ).toDF("key", "line")
    sorted_df = lines_df.sortWithinPartitions("key", "line")
    sorted_df.mapInArrow(write_batches, "file string").write.format("noop").mode(
        "append"
    ).save()


def _entries(dirs_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every non-hidden direct child of the directories in the ``path`` column."""

    def list_children(uri: str) -> list[str]:
        filesystem, path = resolve_filesystem(uri)
        names = (
            entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(path))
        )
        return [
            f"{uri}/{name}"
            for name in names
            if name[0] != "." and (name[0] != "_" or "=" in name)
        ]

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        child_paths = (
            path
            for batch in batches
            for uri in batch["path"].to_pylist()
            for path in list_children(uri)
        )
        for paths in batched(child_paths, _ROWS_PER_BATCH):
            yield pa.record_batch({"path": paths})

    return dirs_df.mapInArrow(list_paths, "path string")


def list_partition_files(
    spark: SparkSession, uris: list[str], num_tasks: int | None = None
) -> DataFrame:
    """List the ``path`` of each file in the partitions under ``uris``. Runs on the executors and collects nothing."""
    roots_df = spark.createDataFrame(pa.table({"path": pa.array(uris, pa.string())}))
    return _entries(
        _entries(roots_df).repartition(num_tasks or shuffle_partitions(spark), "path")
    )


def count_rows_per_file(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return the row ``count`` of each Parquet ``FILE`` in the partitions under ``uris``, reading only footers."""

    def read_row_count(uri: str) -> int:
        filesystem, path = resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            return pq.read_metadata(source).num_rows

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in (batch["path"] for batch in batches):
            yield pa.record_batch(
                {
                    FILE: paths,
                    "count": pa.array(
                        map(read_row_count, paths.to_pylist()), pa.int64()
                    ),
                }
            )

    # Launching a task costs as much as reading a thousand footers, so use one task per core.
    files_df = list_partition_files(spark, uris, spark.sparkContext.defaultParallelism)
    return files_df.mapInArrow(count_rows, to_ddl({FILE: "string", "count": "bigint"}))


def read_partitions(
    spark: SparkSession, uris: list[str], partition_col: str, columns: Schema
) -> DataFrame:
    """Read Parquet data partitioned by ``partition_col`` and add the source ``FILE``. Missing columns are null."""
    schema = StructType.fromDDL(to_ddl({**columns, FILE: "string"}))
    arrow_schema = to_arrow_schema(schema)
    column_names = schema.names

    def read_file(uri: str) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(uri)
        key = unquote(path.split("/")[-2].partition("=")[2])
        constants = {
            partition_col: None if key == _HIVE_DEFAULT_PARTITION else key,
            FILE: uri,
        }
        with filesystem.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(
                _ROWS_PER_BATCH, use_threads=False
            ):
                arrays = dict(zip(batch.schema.names, batch.columns, strict=True))
                for name in (name for name in column_names if name not in arrays):
                    arrays[name] = pa.repeat(
                        pa.scalar(constants.get(name), arrow_schema.field(name).type),
                        len(batch),
                    )
                yield pa.RecordBatch.from_arrays(
                    [arrays[name] for name in column_names], schema=arrow_schema
                )

    def read_files(path_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in (
            batch
            for paths in path_batches
            for uri in paths["path"].to_pylist()
            for batch in read_file(uri)
        ):
            buffer.append(batch)
            if (buffered_rows := buffered_rows + len(batch)) >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return list_partition_files(spark, uris).mapInArrow(read_files, schema)
