"""Incremental join of the two sites' report streams on dealer, VIN and report day."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.facts import filter_valid_vins, with_report_day
from feedhouse.functions.casts import to_int
from feedhouse.operators.columns import blanks_to_null, stack
from feedhouse.operators.joins import prune_by_dates
from feedhouse.storage.table import Table
from feedhouse.streaming.inbox import each_increment

_VEHICLE_DAY_KEY = ["dealer_id", "vin", "report_day"]


def _to_view_reports(staged: DataFrame, site: str, views_col: str) -> DataFrame:
    valid_df = filter_valid_vins(with_report_day(blanks_to_null(staged)))
    return valid_df.select(
        F.lit(site).alias("site"),
        "row_id",
        *_VEHICLE_DAY_KEY,
        "staged_at",
        to_int(views_col).alias("vdp"),
    )


def _select_site_reports(reports: DataFrame, site: str) -> DataFrame:
    prefixed_cols = [
        f"{name} AS {site}_{name}"
        for name in ("row_id", "staged_at", "vdp", "increment")
    ]
    return reports.filter(F.col("site") == site).selectExpr(
        *_VEHICLE_DAY_KEY, *prefixed_cols
    )


@dataclass(frozen=True)
class CrossFeedViews:
    """Reports and matched pairs stored under ``path``. Reports match if staged within ``hours`` of each other.

    A stream-stream join would process each key in a single task and drop rows behind the watermark. Instead,
    each micro-batch is batch-joined to the stored reports from the surrounding days, which retains late data
    and lets Spark split skewed keys.
    """

    spark: SparkSession
    path: str
    hours: int = 48

    input_columns: ClassVar = (
        "row_id",
        "staged_at",
        "dealer_id",
        "vin",
        "report_date",
        "detailviews",
        "vdps",
    )

    @property
    def reports(self) -> Table:
        return Table(self.spark, f"{self.path}/reports")

    @property
    def pairs(self) -> Table:
        return Table(self.spark, f"{self.path}/pairs")

    def follow(self, listings: DataFrame, stats: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each matched pair once both reports have arrived."""
        reports = stack(
            [
                _to_view_reports(listings, "listing", "detailviews"),
                _to_view_reports(stats, "stats", "vdps"),
            ]
        )
        return each_increment(reports, self._absorb)

    def read(self) -> DataFrame:
        """Return all matched pairs and the listing reports that are still unmatched."""
        pairs = self.pairs.read()
        listings = _select_site_reports(self.reports.read(), "listing")
        unmatched = listings.join(
            pairs.select("listing_row_id").distinct(), "listing_row_id", "left_anti"
        )
        return stack([pairs, unmatched]).select(*pairs.columns)

    def _absorb(self, batch_df: DataFrame, increment: int) -> None:
        label = str(increment)
        tagged_df = batch_df.selectExpr(
            "*", f"{increment}L AS increment", "date(staged_at) AS staged_day"
        )
        new_reports = self.reports.append_once(label, lambda: tagged_df)
        self.pairs.append_once(label, lambda: self._new_pairs(new_reports, increment))

    def _new_pairs(self, new_reports: DataFrame, increment: int) -> DataFrame:
        """Join new listings to all stats and earlier listings to new stats, so each pair is emitted only once."""
        tolerance = f"INTERVAL {self.hours} HOURS"
        days = new_reports.selectExpr(
            f"explode(sequence(date(staged_at - {tolerance}), date(staged_at + {tolerance})))"
        )
        candidates = prune_by_dates(self.reports.read(), days, "staged_day")
        previous_reports = candidates.filter(F.col("increment") < increment)
        join_inputs = [(new_reports, candidates), (previous_reports, new_reports)]
        return (
            stack(
                _select_site_reports(listings, "listing").join(
                    _select_site_reports(stats, "stats"), _VEHICLE_DAY_KEY
                )
                for listings, stats in join_inputs
            )
            .filter(f"abs(listing_staged_at - stats_staged_at) <= {tolerance}")
            .select(
                "listing_row_id",
                "stats_row_id",
                *_VEHICLE_DAY_KEY,
                "listing_vdp",
                "stats_vdp",
            )
        )
