"""Streaming aggregation of daily view totals per dealer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.facts import filter_valid_vins, with_report_day
from feedhouse.functions.casts import to_int
from feedhouse.operators.collapse import first_row_aggs, total
from feedhouse.operators.columns import blanks_to_null, stack
from feedhouse.operators.joins import prune_by_dates
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table
from feedhouse.streaming.inbox import each_increment
from feedhouse.streaming.keyed_table import KeyedTable

_DEALER_DAY_KEY = ["dealer_id", "report_day"]
_VEHICLE_DAY_KEY = [*_DEALER_DAY_KEY, "vin"]
_METRICS = ("vin_count", "vdp", "srp", "repeat_rows", "late_rows")


@dataclass(frozen=True)
class DealerViews:
    """Tables under ``path`` for the daily totals, the rows already counted, and late-arriving rows.

    A row is late if it was staged more than ``grace_days`` after its report day. Lateness is derived from the row
    itself rather than a watermark, so the totals do not depend on micro-batch boundaries.
    """

    spark: SparkSession
    path: str
    grace_days: int = 3

    @property
    def totals(self) -> KeyedTable:
        return KeyedTable(Table(self.spark, f"{self.path}/totals"), _DEALER_DAY_KEY)

    @property
    def late_rows(self) -> Table:
        return Table(self.spark, f"{self.path}/late")

    def follow(self, stats: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the tables. VIN statistics must arrive in ``row_id`` order."""
        valid_df = filter_valid_vins(with_report_day(blanks_to_null(stats)))
        is_late = F.datediff(F.expr("date(staged_at)"), "report_day") > self.grace_days
        return each_increment(valid_df.withColumn("late", is_late), self._absorb)

    def _absorb(self, batch_df: DataFrame, increment: int) -> None:
        batch_df, label = materialize(batch_df), str(increment)
        self.late_rows.append_once(label, lambda: batch_df.filter("late").drop("late"))
        counted = self._count_once(batch_df.filter("NOT late"), label)
        partial_totals = [
            batch_df.selectExpr(
                *_DEALER_DAY_KEY,
                "int(NOT late) AS repeat_rows",
                "int(late) AS late_rows",
            ),
            counted.selectExpr(
                *_DEALER_DAY_KEY, "1 AS vin_count", "vdp", "srp", "-1 AS repeat_rows"
            ),
            *self.totals.before(increment, batch_df),
        ]
        totals = (
            stack(partial_totals)
            .groupBy(*_DEALER_DAY_KEY)
            .agg(*[total(name).alias(name) for name in _METRICS])
        )
        self.totals.update(totals, increment)

    def _count_once(self, on_time_df: DataFrame, label: str) -> DataFrame:
        """Record and return the first row per dealer, day and VIN, excluding keys that were already counted."""
        counted = Table(self.spark, f"{self.path}/counted")
        typed = on_time_df.withColumns({"vdp": to_int("vdps"), "srp": to_int("srps")})
        deduplicated = typed.groupBy(*_VEHICLE_DAY_KEY).agg(
            *first_row_aggs(["vdp", "srp"], "row_id")
        )
        if counted.exists():
            existing = prune_by_dates(
                counted.read(), on_time_df.select("report_day"), "report_day"
            )
            deduplicated = deduplicated.join(existing, _VEHICLE_DAY_KEY, "left_anti")
        return counted.append_once(label, lambda: deduplicated)
