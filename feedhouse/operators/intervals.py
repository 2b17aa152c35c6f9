"""Interval overlap detection using a sweep line instead of pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import running_totals


def _sweep_endpoints(intervals: DataFrame, key: str) -> DataFrame:
    """Return both endpoints of each distinct interval, with running aggregates over the preceding endpoints.

    Ends sort before starts at the same instant, since adjacent intervals do not overlap. ``reach_before``
    is the interval with the latest end among those already started.
    """
    interval_counts = intervals.groupBy(key, "opens", "closes").agg(
        F.count("*").alias("copies")
    )
    endpoints = interval_counts.selectExpr(
        "*", "stack(2, opens, true, closes, false) AS (instant, is_start)"
    ).selectExpr(
        "*",
        "struct(instant, is_start, opens, closes) AS point",
        "IF(is_start, copies, 0) AS started",
        "IF(is_start, 0, copies) AS ended",
        "IF(is_start, struct(closes, opens), NULL) AS reach",
    )
    return running_totals(
        endpoints, [key], "point", sums=["started", "ended"], maxima=["reach"]
    )


def with_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Keep intervals that overlap another with the same key, adding ``overlaps`` and ``longest_overlap``.

    The bounds must be numeric, with ``opens < closes``. An interval's overlap count is the number of intervals
    that start before its end, minus those that have ended by its start, minus one for itself.

    Among earlier-starting intervals, the one with the latest end gives the longest overlap, and that length is
    recorded for both. This also covers later-starting intervals: either they record their overlap on this one,
    or an interval with a later end already overlaps it by at least as much.
    """
    endpoints = _sweep_endpoints(intervals, key).withColumn(
        "shared",
        F.expr(
            "IF(is_start AND reach_before.closes > opens, least(closes, reach_before.closes) - opens, 0)"
        ),
    )
    current_overlaps = endpoints.selectExpr(
        key,
        "opens",
        "closes",
        "IF(is_start, -ended_before, started_before - 1) AS others",
        "IF(copies > 1, closes - opens, shared) AS shared",
    )
    preceding_overlaps = endpoints.filter("shared > 0").select(
        key, "reach_before.opens", "reach_before.closes", "shared"
    )
    interval_keys = [key, "opens", "closes"]
    overlap_stats = (
        stack([current_overlaps, preceding_overlaps])
        .groupBy(*interval_keys)
        .agg(
            F.sum("others").alias("overlaps"), F.max("shared").alias("longest_overlap")
        )
    )
    return join_summary(
        intervals, overlap_stats.filter(F.col("overlaps") > 0), interval_keys
    )
