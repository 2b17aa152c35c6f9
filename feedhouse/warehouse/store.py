"""Warehouse table locations and run metadata."""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, SparkSession

from feedhouse.feeds import Feed
from feedhouse.functions.dates import time_literal
from feedhouse.schemas import TABLES, WAREHOUSE_TABLES
from feedhouse.sources.tables import table_path
from feedhouse.storage.filesystem import Location
from feedhouse.storage.layout import DEALER_FOLDER
from feedhouse.storage.table import Table

# Key columns of the tables that support row-level upserts.
_TABLE_KEYS = {"vehicles": ("vin",), "vehicle_views": ("id",)}


@dataclass(frozen=True)
class Run:
    """Metadata for a single load run.

    All rows written by the run share the same UTC ``time``. Rerunning with the same ``name`` skips
    completed writes; with a new name, the input is treated as newly arrived data.
    """

    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    name: str = field(default_factory=lambda: uuid4().hex)

    def stamp(self, *columns: str) -> dict[str, Column]:
        """Map each column name to the run timestamp literal."""
        return dict.fromkeys(columns, time_literal(self.time))

    def label(self, *feeds: Feed) -> str:
        """Return the idempotency key for this run's writes for the given feeds."""
        return ".".join([self.name, *(feed.name for feed in feeds)])


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables and each feed's auxiliary tables, stored under ``path``.

    Tables found in ``seed_dir`` are seeded with those rows. Seed data is never copied or modified.
    """

    spark: SparkSession
    path: str
    seed_dir: str | None = None

    def __getitem__(self, name: str) -> Table:
        seed_path = self.seed_dir and table_path(self.seed_dir, name)
        if seed_path and not Location(self.spark, seed_path).exists():
            seed_path = None
        return Table(
            self.spark,
            f"{self.path}/{name}",
            WAREHOUSE_TABLES[name],
            seed_path,
            key=_TABLE_KEYS.get(name, ()),
        )

    def pages(self) -> Table:
        """Return the table of raw vendor responses."""
        return Table(self.spark, f"{self.path}/pages", TABLES["feed_pages"])

    def errors(self) -> Table:
        """Return the table of all pages from failed requests, with the failure reason."""
        return Table(
            self.spark,
            f"{self.path}/errors",
            {**TABLES["feed_pages"], "outcome": "string"},
        )

    def staging_path(self, feed: Feed) -> str:
        """Return the staging directory for the feed's latest delimited files."""
        return f"{self.path}/staged/{feed.name}"

    def checkpoint_path(self, feed: Feed, stream: str) -> str:
        """Return the checkpoint location for one of the feed's streams."""
        return f"{self.path}/checkpoints/{feed.name}/{stream}"

    def history(self, feed: Feed) -> Table:
        """Return the feed's history table, which holds the first row received for each key, as strings."""
        partition_column = DEALER_FOLDER if feed.per_dealer else None
        return Table(
            self.spark,
            f"{self.path}/history/{feed.name}",
            partition_by=partition_column,
        )

    def history_columns(self, feed: Feed) -> Table:
        """Return the table that tracks columns added to each dealer's history schema."""
        schema = {"dealer_id": "string", "column_name": "string"}
        return Table(self.spark, f"{self.path}/history_columns/{feed.name}", schema)

    def landing(self, feed: Feed) -> Table:
        """Return the table of the feed's latest rows as strings, with columns renamed for loading."""
        return Table(self.spark, f"{self.path}/landing/{feed.name}", sets_aside=True)

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of all rows from batches that failed validation."""
        return Table(self.spark, f"{self.path}/quarantine/{feed.name}")

    def released(self, feed: Feed) -> Table:
        """Return the table of repaired rows from batches released from quarantine."""
        return Table(self.spark, f"{self.path}/released/{feed.name}")

    def batch_log(self, feed: Feed) -> Table:
        """Return the log of inserted row counts per batch and target table."""
        return Table(self.spark, f"{self.path}/batch_log/{feed.name}")
