"""Approximate metrics computed from bounded-size sketches, avoiding a shuffle of individual VINs or prices."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import view_rows, with_price, filter_valid_vins, with_report_day
from feedhouse.feeds import FEEDS, LISTINGS
from feedhouse.functions.casts import MONEY
from feedhouse.functions.dates import week_start
from feedhouse.functions.text import normalize_name
from feedhouse.plans.context import read_feed_vins
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import new_scratch_path
from feedhouse.storage.table import Table

# Sketch sizes. Standard errors are about 0.6% for reach and 0.4% for overlap, and the quantile
# rank error is below 0.1%.
_REACH_LOG_SIZE = 15
_OVERLAP_LOG_SIZE = 16
_QUANTILE_SIZE = 4000

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Prices go up to 10^19 cents. Subtracting this offset fits them into the sketch's exact signed 64-bit range.
_CENTS_OFFSET = 5 * 10**18


def approx_vin_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct VINs viewed per site by day, week and month.

    One HyperLogLog sketch is stored per site and day, and all periods are rolled up from those sketches.
    """
    views = view_rows(read_table(spark, data_dir, "vehicle_views")).filter("vdp > 0")
    daily_sketches = Table(spark, new_scratch_path(spark, "daily-reach")).replace(
        views.groupBy("source", "view_day").agg(
            F.count("*").alias("view_rows"),
            F.hll_sketch_agg("vin", _REACH_LOG_SIZE).alias("cars"),
        )
    )
    periods_sql = "stack(3, 'day', view_day, 'week', trunc(view_day, 'week'), 'month', trunc(view_day, 'month'))"
    vin_estimate = F.hll_sketch_estimate(F.hll_union_agg("cars"))
    return (
        daily_sketches.selectExpr("*", f"{periods_sql} AS (period_kind, period_start)")
        .groupBy("source", "period_kind", "period_start")
        .agg(F.sum("view_rows").alias("view_rows"), vin_estimate.alias("vin_estimate"))
    )


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of VINs shared by each pair of feeds, using one Theta sketch per feed."""
    vins_by_feed = {name: F.when(F.col("feed") == name, F.col("vin")) for name in FEEDS}
    sketches = filter_valid_vins(read_feed_vins(spark, data_dir)).agg(
        *[
            F.theta_sketch_agg(vin, _OVERLAP_LOG_SIZE).alias(name)
            for name, vin in vins_by_feed.items()
        ]
    )
    feed_pairs = [
        F.struct(
            F.lit(feed_a).alias("feed_a"),
            F.lit(feed_b).alias("feed_b"),
            F.theta_sketch_estimate(feed_a).alias("vins_a"),
            F.theta_sketch_estimate(feed_b).alias("vins_b"),
            F.theta_sketch_estimate(F.theta_intersection(feed_a, feed_b)).alias(
                "shared_vins"
            ),
        )
        for feed_a, feed_b in combinations(sorted(FEEDS), 2)
    ]
    estimates = sketches.select(F.inline(F.array(*feed_pairs)))
    return estimates.withColumn(
        "shared_vins", F.least("shared_vins", "vins_a", "vins_b")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles per make and week, using one KLL sketch per group."""
    listings = with_price(
        with_report_day(read_staged(spark, data_dir, LISTINGS))
    ).filter("vehiclemake IS NOT NULL")
    make = normalize_name("vehiclemake").alias("make")
    week = week_start("report_day").alias("week_start")
    sketches = listings.groupBy(make, week).agg(
        F.count("*").alias("priced_rows"),
        F.kll_sketch_agg_bigint(
            F.expr(f"bigint(price * 100 - {_CENTS_OFFSET})"), _QUANTILE_SIZE
        ).alias("sketch"),
    )
    quantiles = sketches.withColumn(
        "cents",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(_QUANTILES.values()))),
    )
    price_exprs = [
        f"CAST((cents[{i}] + {_CENTS_OFFSET}BD) / 100 AS {MONEY}) AS {name}"
        for i, name in enumerate(_QUANTILES)
    ]
    return quantiles.selectExpr("make", "week_start", "priced_rows", *price_exprs)
