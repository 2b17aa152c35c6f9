"""A versioned table with one current row per key, updated by a stream."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.collapse import keep_first
from feedhouse.operators.joins import join_summary
from feedhouse.storage.table import Table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each micro-batch appends its changed rows, and reads return the latest row per key.

    Writes are idempotent per increment. Compaction drops superseded rows every ``compact_every`` increments.
    """

    versions: Table
    keys: Sequence[str]
    compact_every: int = 100

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions.read()).drop("increment")

    def before(self, increment: int, keys_df: DataFrame) -> list[DataFrame]:
        """Return the state of the keys in ``keys_df`` before ``increment``, or ``[]`` if the table does not exist."""
        if not self.versions.exists():
            return []
        previous_versions = join_summary(
            self._earlier(increment),
            keys_df.select(*self.keys).distinct(),
            self.keys,
            "left_semi",
        )
        return [self._newest(previous_versions).drop("increment")]

    def update(self, df: DataFrame, increment: int) -> None:
        """Upsert rows by appending them as the latest version of their keys."""
        if increment > 0 and increment % self.compact_every == 0:
            self.versions.replace(self._newest(self._earlier(increment)))
        self.versions.append(
            df.withColumn("increment", F.lit(increment).cast("bigint"))
        )

    def _earlier(self, increment: int) -> DataFrame:
        return self.versions.read().filter(F.col("increment") < increment)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return keep_first(
            versions.withColumn("_age", -F.col("increment")), self.keys, ["_age"]
        ).drop("_age")
