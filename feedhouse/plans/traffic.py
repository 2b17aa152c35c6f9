"""Reports on vehicle page views across the two retail sites."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedhouse.facts import get_daily_views, filter_valid_vins
from feedhouse.feeds import LISTINGS, VIN_STATS
from feedhouse.functions.dates import week_start
from feedhouse.operators.collapse import (
    aggregate_by_key,
    max_aggs,
    first_row_aggs,
    total,
)
from feedhouse.operators.columns import stack
from feedhouse.plans.context import read_profiles
from feedhouse.sources.tables import read_table
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.catalog import NAME_COLUMNS


def _read_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_views(read_table(spark, data_dir, "vehicle_views"))


def _view_totals() -> list[Column]:
    return [total("vdp").alias("vdp"), total("srp").alias("srp")]


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window per VIN and source between two day offsets. Missing days do not extend the frame."""
    return (
        Window.partitionBy("vin", "source")
        .orderBy(F.unix_date("view_day"))
        .rangeBetween(start, end)
    )


def views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly views by site, make and model. ``depth`` distinguishes subtotals from null makes and models."""
    dimensions = ["source", "week_start", *NAME_COLUMNS]
    weekly_views = (
        _read_daily_views(spark, data_dir)
        .groupBy("vin", "source", week_start("view_day").alias("week_start"))
        .agg(F.count("*").alias("view_days"), *_view_totals())
    )
    return (
        weekly_views.join(
            read_profiles(spark, data_dir).select("vin", *NAME_COLUMNS), "vin", "left"
        )
        .groupingSets(
            [dimensions[:size] for size in range(1, len(dimensions) + 1)], *dimensions
        )
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS depth"),
            F.count_distinct("vin").alias("vin_count"),
            F.sum("view_days").alias("view_days"),
            *_view_totals(),
        )
        .selectExpr(
            "depth",
            *dimensions,
            "vin_count",
            "view_days",
            "vdp",
            "srp",
            "try_divide(vdp, srp) AS vdp_per_srp",
        )
    )


def source_views_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's views on the two sites, over the days on which both report it."""
    sites = {"listings": LISTINGS.name, "stats": VIN_STATS.name}
    pivot_columns = {
        f"{site}_{metric}": (source, metric)
        for metric in ("vdp", "srp")
        for site, source in sites.items()
    }
    pivoted_views = (
        _read_daily_views(spark, data_dir)
        .filter(F.col("source").isin(*sites.values()))
        .groupBy("vin", "view_day")
        .agg(
            *[
                F.max(
                    F.when(F.col("source") == source, F.coalesce(metric, F.lit(0)))
                ).alias(name)
                for name, (source, metric) in pivot_columns.items()
            ]
        )
        .withColumn(
            "shared", F.expr("listings_vdp IS NOT NULL AND stats_vdp IS NOT NULL")
        )
    )
    totals_by_vin = pivoted_views.groupBy("vin").agg(
        F.expr("count_if(shared) AS shared_days"),
        F.expr("count_if(stats_vdp IS NULL) AS listings_only_days"),
        F.expr("count_if(listings_vdp IS NULL) AS stats_only_days"),
        *[F.expr(f"sum(IF(shared, {name}, 0)) AS {name}") for name in pivot_columns],
    )
    leading_source = (
        F.when(F.expr("listings_vdp > stats_vdp"), LISTINGS.name)
        .when(F.expr("listings_vdp < stats_vdp"), VIN_STATS.name)
        .when(F.expr("shared_days > 0"), "tie")
    )
    return totals_by_vin.withColumn("leader", leading_source)


def rolling_vehicle_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day, previous 7-day and cumulative view totals per vehicle and site."""
    trailing_week = _day_range_window(-6, 0)

    def rolling_sum(metric: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(metric).over(window), F.lit(0))

    return _read_daily_views(spark, data_dir).select(
        "vin",
        "source",
        "view_day",
        "vdp",
        F.count("*").over(trailing_week).cast("int").alias("days_7"),
        rolling_sum("vdp", trailing_week).alias("vdp_7"),
        rolling_sum("srp", trailing_week).alias("srp_7"),
        rolling_sum("vdp", _day_range_window(-13, -7)).alias("vdp_previous_7"),
        rolling_sum("vdp", _day_range_window(Window.unboundedPreceding, 0)).alias(
            "vdp_to_date"
        ),
    )


def view_spikes(
    spark: SparkSession, data_dir: str, factor: int = 5, min_views: int = 50
) -> DataFrame:
    """Flag days on which a vehicle's search views exceed ``factor`` times their median over the previous 14 days.

    Such spikes are typical of bot traffic. The baseline requires at least 7 days of data in that window.
    """
    valid_views = _read_daily_views(spark, data_dir).filter("srp >= 0")
    with_baseline = valid_views.withColumn(
        "baseline", F.collect_list("srp").over(_day_range_window(-14, -1))
    )
    return (
        with_baseline.filter(f"srp >= {min_views} AND size(baseline) >= 7")
        .withColumns(
            {"baseline": F.sort_array("baseline"), "baseline_days": F.size("baseline")}
        )
        .selectExpr(
            "vin",
            "source",
            "view_day",
            "srp",
            "baseline_days",
            "baseline[(baseline_days - 1) DIV 2] / 2 + baseline[baseline_days DIV 2] / 2 AS baseline_median",
        )
        .filter(f"srp > {factor} * baseline_median")
    )


def top_vehicles_per_model(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Rank the most viewed vehicles of each make and model, with their share of the model's detail views."""
    totals_by_vin = (
        _read_daily_views(spark, data_dir).groupBy("vin").agg(*_view_totals())
    )
    vehicles = materialize(
        totals_by_vin.join(
            read_profiles(spark, data_dir).select("vin", *NAME_COLUMNS).dropna(), "vin"
        )
    )
    rank_window = Window.partitionBy(*NAME_COLUMNS).orderBy(
        F.desc("vdp"), F.desc("srp"), "vin"
    )
    # Filtering on the rank lets each input task shuffle only its local top N rows per model.
    top_vehicles = vehicles.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    return top_vehicles.join(
        vehicles.groupBy(*NAME_COLUMNS).agg(F.sum("vdp").alias("model_vdp")),
        NAME_COLUMNS,
    ).selectExpr(
        *NAME_COLUMNS,
        "place",
        "vin",
        "vdp",
        "srp",
        "try_divide(vdp, model_vdp) AS vdp_share",
    )


def vehicle_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's profile, views, mileage and auction history in one row.

    Each table is aggregated to one row per VIN before the union. Undated rows contribute a VIN but no metrics.
    """
    views, odometer, auctions = (
        filter_valid_vins(read_table(spark, data_dir, name))
        for name in ("vehicle_views", "odometer", "auctions")
    )
    view_summary = (
        views.groupBy("vin", "source", F.expr("date(date_occurred) AS view_day"))
        .agg(*first_row_aggs(["vdp", "srp"], "id"))
        .groupBy("vin")
        .agg(
            *[
                F.expr(f"sum({metric}) FILTER (WHERE view_day IS NOT NULL) AS {metric}")
                for metric in ("vdp", "srp")
            ],
            F.min("view_day").alias("first_view_day"),
            F.max("view_day").alias("last_view_day"),
        )
    )
    mileage_summary = odometer.groupBy("vin").agg(
        F.expr(
            "max(IF(date_taken IS NULL, NULL, struct(date_taken, reading))).reading AS last_reading"
        ),
        F.max("date_taken").alias("last_reading_date"),
    )
    auction_summary = auctions.groupBy("vin").agg(
        F.count_distinct("sale_date").alias("auction_days"),
        F.max("sale_date").alias("last_sale_date"),
    )
    profiles = read_profiles(spark, data_dir).select(
        "vin", *NAME_COLUMNS, "model_year", "damaged"
    )
    unioned = stack([profiles, view_summary, mileage_summary, auction_summary])
    return aggregate_by_key(unioned, ["vin"], *max_aggs(unioned.columns[1:])).fillna(
        0, ["vdp", "srp", "auction_days"]
    )
