"""A versioned table of plain Parquet or text files with atomic writes.

Spark's ``overwrite`` deletes the old rows before the new ones exist, and a failed ``append`` can leave partial
output behind. Here each write goes to its own subdirectory and is committed only when a numbered version file
lists it. The latest version lists all live subdirectories and their columns, so it is enough to open the table.
Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted
from feedhouse.operators.columns import align_columns, stack
from feedhouse.schemas import Schema, to_ddl
from feedhouse.storage.filesystem import NO_SUCCESS_FILE_OPTIONS, Location, load_folders
from feedhouse.storage.small_files import (
    FILE,
    count_rows_per_file,
    read_partitions,
    write_delimited,
    write_partitions,
)

_LABEL = re.compile(r"[\w.-]+", re.ASCII)

# Partition column for the per-write subdirectories, which sort in write order. This column name is reserved.
WRITE = "@write"
_SET_ASIDE = "_superseded"

Publish = Callable[..., DataFrame | None]


class WriteContents(NamedTuple):
    """The stored ``rows`` of a write, and its ``files`` with the row ``count`` per ``FILE``."""

    rows: DataFrame
    files: DataFrame


class _Write(NamedTuple):
    kind: str
    folder: str
    has_files: bool


class _Version(NamedTuple):
    """Table snapshot after a write: that write's label and columns, and the merged columns of all ``live`` writes."""

    number: int
    label: str
    written_columns: Schema
    columns: Schema
    live: Sequence[_Write]


@dataclass(frozen=True)
class Table:
    """A versioned table stored under ``path``.

    With a ``schema``, written columns are aligned to it by name, and extra columns are stored as lineage
    columns that by default are returned only to the writer. Without one, the schema evolves to include new columns.
    ``seed`` is the path of read-only Parquet data that forms the table's initial contents. ``key`` identifies
    a row for :meth:`upsert`.

    Replaced files stay in place by default so that running readers can still find them. If other tools read the
    table as a plain directory, enable ``sets_aside`` to archive them in a subdirectory that Spark and Hadoop ignore.

    On a mounted file system, a partitioned table with ``small_delimited`` set is written by :func:`write_delimited`.

    A write lists its files in order to return the stored rows. Pass ``read_back=False`` to skip both.
    """

    spark: SparkSession
    path: str
    schema: Schema | None = None
    seed: str | None = None
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    sets_aside: bool = False
    small_delimited: bool = False

    def exists(self) -> bool:
        """Return whether the table has a seed or a committed write."""
        return self.seed is not None or self._version_file(1).exists()

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def read(self, lineage: Schema | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``lineage`` specifies extra columns beyond the schema, which are null for rows written without them.
        """
        version = self._newest()
        schema = {**self._columns(version), **(lineage or {})}
        dfs = [self._scan_with_folder(version.live, schema)]
        if self.seed is not None and not any(
            write.kind == "replace" for write in version.live
        ):
            seed_df = (
                self.spark.read.schema(to_ddl(schema))
                .parquet(self.seed)
                .withColumn(WRITE, F.lit(""))
            )
            dfs = [seed_df, *dfs] if version.live else [seed_df]
        df = stack(dfs)
        if upserts := [write for write in version.live if write.kind == "upsert"]:
            upserts_df = self._scan_with_folder(upserts, schema)
            is_superseded = [df[name] == upserts_df[name] for name in self.key] + [
                df[WRITE] < upserts_df[WRITE]
            ]
            df = df.join(upserts_df, is_superseded, "left_anti")
        return df.drop(WRITE)

    def read_whole(self) -> DataFrame:
        """Read all rows with their source ``FILE``. Intended for full scans that need no file or column pruning."""
        version = self._newest()
        columns = self._columns(version)
        if (
            self.seed
            or self.key
            or self.file_format != "parquet"
            or not self._has_small_files(columns)
        ):
            return self.read().withColumn(FILE, F.input_file_name())
        return read_partitions(
            self.spark, self._uris(version.live), self.partition_by, columns
        )

    def latest(self) -> DataFrame:
        """Read the rows of the latest committed write."""
        version = self._newest()
        return self._scan(version.live[-1:], self._columns(version))

    def written_under(self, labels: Sequence[str]) -> DataFrame:
        """Read the stored rows of the committed writes with these labels in a single scan."""
        versions = list(map(self._labelled, labels))
        columns = {
            name: dtype
            for version in versions
            for name, dtype in version.written_columns.items()
        }
        return self._scan([version.live[-1] for version in versions], columns)

    def contents_of(self, label: str) -> WriteContents:
        """Return a committed write's rows and per-file row counts. Small-file Parquet partitions are listed lazily."""
        version = self._labelled(label)
        writes = version.live[-1:]
        columns = version.written_columns
        if self.file_format == "parquet" and self._has_small_files(columns):
            uris = self._uris(writes)
            df = read_partitions(self.spark, uris, self.partition_by, columns).drop(
                FILE
            )
            return WriteContents(df, count_rows_per_file(self.spark, uris))
        df = self._scan(writes, columns)
        return WriteContents(
            df, df.select(F.input_file_name().alias(FILE)).groupBy(FILE).count()
        )

    def additions(self) -> DataFrame:
        """Read the rows appended since the seed or the last replace, without applying upserts."""
        version = self._newest()
        return self._scan(
            [write for write in version.live if write.kind == "append"],
            self._columns(version),
        )

    def append(self, df: DataFrame, read_back: bool = True) -> DataFrame | None:
        """Append rows and return them as stored."""
        return self._draft("append", "", df)(read_back)

    def replace(self, df: DataFrame, read_back: bool = True) -> DataFrame | None:
        """Overwrite the table and return the stored rows. ``df`` may be derived from the table itself."""
        return self._draft("replace", "", df)(read_back)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows by ``key`` and return them as stored.

        Uses merge-on-read: only ``df`` is written, and reads filter out superseded rows until a :meth:`replace`
        compacts the table.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key")
        return self._draft("upsert", "", df)()

    def append_once(
        self, label: str, build_df: Callable[[], DataFrame], read_back: bool = True
    ) -> DataFrame | None:
        """Append ``build_df()`` unless a write with this label is already committed, and return that write's rows.

        The append is idempotent, so a restarted job that reuses its labels resumes where it stopped.
        """
        if read_back:
            return self.draft_once(label, build_df)()
        return (
            None
            if self.has_write(label)
            else self.draft_once(label, build_df)(read_back=False)
        )

    def draft_once(self, label: str, build_df: Callable[[], DataFrame]) -> Publish:
        """Run :meth:`append_once` in two phases: stage the files now and return a callable that commits them."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if committed_version := self._labelled(label):
            return partial(
                self._scan,
                committed_version.live[-1:],
                committed_version.written_columns,
            )
        return self._draft("append", label, build_df())

    def folders(self) -> list[str]:
        """Return the live data directories, excluding the seed, for external readers."""
        return [f"{self.path}/{write.folder}" for write in self._newest().live]

    def superseded(self) -> list[str]:
        """Return directories that were replaced, or orphaned before a later write, for a retention policy to expire."""
        archived = [f"{_SET_ASIDE}/{name}" for name in self._at(_SET_ASIDE).find("*")]
        return [
            f"{self.path}/{name}"
            for name in archived + self._dead_folders(self._newest())
        ]

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _uris(self, writes: Sequence[_Write]) -> list[str]:
        return [self._at(write.folder).uri for write in writes if write.has_files]

    def _version_file(self, number: int) -> Location:
        return self._at(f"_versions/{number:08d}.json")

    def _label_file(self, label: str) -> Location:
        """Return the file that records which version number a labelled write attempted to commit."""
        return self._at(f"_versions/label-{label}")

    def _version(self, number: int) -> _Version:
        metadata = json.loads(self._version_file(number).read_text())
        return _Version(
            **metadata | {"live": [_Write(*write) for write in metadata["live"]]}
        )

    def _newest(self) -> _Version:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        upper = bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda n: not self._version_file(n).exists(),
        )
        return self._version(upper - 1) if upper > 1 else _Version(0, "", {}, {}, [])

    def _labelled(self, label: str) -> _Version | None:
        number = (
            int(self._label_file(label).read_text() or 0)
            if self._label_file(label).exists()
            else 0
        )
        if (
            number
            and self._version_file(number).exists()
            and (version := self._version(number)).label == label
        ):
            return version
        return None

    def _columns(self, version: _Version) -> Schema:
        if self.schema is None and not version.live:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.schema or version.columns

    def _dead_folders(self, version: _Version) -> list[str]:
        names = set(Location(self.spark, self.path).find(f"{WRITE}=*")) - {
            write.folder for write in version.live
        }
        return sorted(
            name for name in names if name < f"{WRITE}={version.number + 1:08d}"
        )

    def _has_small_files(self, columns: Schema) -> bool:
        """Return whether this table can use :mod:`feedhouse.storage.small_files`."""
        is_supported = self.file_format in ("parquet", "text") and not self.options
        return (
            is_supported
            and columns.get(self.partition_by) == "string"
            and self._at("").uri.startswith("file:")
        )

    def _draft(self, kind: str, label: str, df: DataFrame) -> Publish:
        if self.schema is not None:
            df = align_columns(df, dict(df.dtypes) | dict(self.schema))
        folder = f"{WRITE}={self._newest().number + 1:08d}-{kind}-{uuid4().hex[:12]}"
        if self._has_small_files(dict(df.dtypes)):
            write_partitions(
                df, self._at(folder).uri, self.partition_by, self.file_format
            )
        elif self.small_delimited and self._at(folder).uri.startswith("file:"):
            write_delimited(df, self._at(folder).uri, self.partition_by, self.options)
        else:
            options = {**self.options, **NO_SUCCESS_FILE_OPTIONS}
            df.write.save(
                f"{self.path}/{folder}",
                self.file_format,
                partitionBy=self.partition_by,
                **options,
            )
        has_files = self.partition_by is None or self._at(folder).holds(
            f"{self.partition_by}=*"
        )
        return partial(
            self._publish, _Write(kind, folder, has_files), label, dict(df.dtypes)
        )

    def _publish(
        self, write: _Write, label: str, columns: Schema, read_back: bool = True
    ) -> DataFrame | None:
        previous = self._newest()
        live_columns, live_writes = (
            ({}, []) if write.kind == "replace" else (previous.columns, previous.live)
        )
        version = _Version(
            previous.number + 1,
            label,
            columns,
            {**live_columns, **columns},
            [*live_writes, write],
        )
        if label:
            self._label_file(label).write_text(str(version.number))
        self._version_file(version.number).publish_text(json.dumps(version._asdict()))
        if self.sets_aside:
            for folder in self._dead_folders(version):
                self._at(folder).move_to(self._at(f"{_SET_ASIDE}/{folder}"))
        return self._scan([write], columns) if read_back else None

    def _scan(self, writes: Sequence[_Write], schema: Schema) -> DataFrame:
        return self._scan_with_folder(writes, schema).drop(WRITE)

    def _scan_with_folder(self, writes: Sequence[_Write], schema: Schema) -> DataFrame:
        schema = {**schema, WRITE: "string"}
        folders = [f"{self.path}/{write.folder}" for write in writes if write.has_files]
        if not folders:
            return align_columns(self.spark.range(0).filter("false").select(), schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(to_ddl(schema))
            .options(**self.options)
        )
        df = load_folders(self.spark, reader.option("basePath", self.path), folders)
        return df.selectExpr(*map(quoted, schema)) if self.partition_by else df
