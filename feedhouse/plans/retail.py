"""Reports on dealers, their ads and their prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.facts import (
    AD_KEYS,
    ad_days,
    get_ad_records,
    get_latest_ad_records,
    cast_listings,
    with_price,
    filter_valid_vins,
)
from feedhouse.feeds import LISTINGS
from feedhouse.functions.casts import MONEY, to_int
from feedhouse.functions.dates import week_start
from feedhouse.functions.text import normalize_name
from feedhouse.operators.collapse import keep_first, first_row_aggs, total
from feedhouse.operators.columns import with_non_null_column
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import exact_median, running_totals, with_day_sessions
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.catalog import NAME_COLUMNS, with_normalized_names


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dealer's weekly funnel from search views to contacts, with inventory size and median price."""
    group_keys = ["dealer_id", "week_start"]
    funnel_metrics = ("srp", "vdp", "contacts")
    funnel_totals = [total(metric).alias(metric) for metric in funnel_metrics]
    per_ad_price = materialize(
        ad_days(read_staged(spark, data_dir, LISTINGS))
        .groupBy(*AD_KEYS, week_start("report_day").alias("week_start"), "price")
        .agg(F.count("*").alias("days"), *funnel_totals)
    )
    totals = per_ad_price.groupBy(*group_keys).agg(
        F.count_distinct("classifiedadid").alias("ads"),
        F.sum("days").alias("ad_days"),
        *funnel_totals,
    )
    price_counts = (
        per_ad_price.filter("price IS NOT NULL")
        .groupBy(*group_keys, "price")
        .agg(F.sum("days").alias("count"))
    )
    dealers = read_table(spark, data_dir, "dealers").filter(
        F.col("feed") == LISTINGS.name
    )
    dealer_names = dealers.groupBy("dealer_id").agg(
        *first_row_aggs(["dealer_name"], "dealer_seq")
    )
    scorecard = join_summary(
        totals,
        exact_median(price_counts, group_keys, "price", "median_price"),
        group_keys,
        "left",
    )
    return scorecard.join(dealer_names, "dealer_id", "left").selectExpr(
        *group_keys,
        "dealer_name",
        "ads",
        "ad_days",
        *funnel_metrics,
        "try_divide(vdp, srp) AS vdp_per_srp",
        "try_divide(contacts, vdp) AS contacts_per_vdp",
        "median_price",
    )


def dealer_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ads added, removed and repriced per dealer and day since the dealer's previous report.

    A lag finds each ad's previous day in stock. The ad was carried over if that is the dealer's previous
    report day, which avoids joining two daily snapshots or holding both in memory.
    """
    ad_window = Window.partitionBy(*AD_KEYS, "deleted").orderBy("report_day")
    ads = ad_days(read_staged(spark, data_dir, LISTINGS)).withColumns(
        {
            "stocked_on": F.when(
                ~F.col("deleted"), F.lag("report_day").over(ad_window)
            ),
            "former_price": F.lag("price").over(ad_window),
        }
    )
    per_day = (
        ads.groupBy("dealer_id", "report_day", "stocked_on")
        .agg(
            F.expr("count_if(NOT deleted) AS ads"),
            F.expr("count_if(price != former_price) AS repriced"),
        )
        .groupBy("dealer_id", "report_day")
        .agg(
            F.sum("ads").alias("in_stock"),
            F.expr("max(struct(stocked_on, ads, repriced)) AS latest"),
        )
    )
    dealer_window = Window.partitionBy("dealer_id").orderBy("report_day")
    with_previous = per_day.withColumns(
        {
            "previous_day": F.lag("report_day").over(dealer_window),
            "former_stock": F.lag("in_stock", 1, 0).over(dealer_window),
        }
    ).withColumn(
        "carried", F.expr("IF(latest.stocked_on = previous_day, latest, NULL)")
    )
    return with_previous.selectExpr(
        "dealer_id",
        "report_day",
        "previous_day",
        "in_stock",
        "in_stock - coalesce(carried.ads, 0) AS added",
        "former_stock - coalesce(carried.ads, 0) AS removed",
        "coalesce(carried.repriced, 0) AS repriced",
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history per ad from daily listings, with one row per price period."""
    ad_window = Window.partitionBy(*AD_KEYS).orderBy("report_day")
    daily_prices = ad_days(read_staged(spark, data_dir, LISTINGS)).filter(
        "price IS NOT NULL"
    )
    changes = daily_prices.withColumns(
        {
            "price_change": (F.col("price") - F.lag("price").over(ad_window)).cast(
                MONEY
            ),
            "days_left": F.count("*").over(Window.partitionBy(*AD_KEYS))
            - F.row_number().over(ad_window)
            + 1,
        }
    ).filter("NOT price_change <=> 0")
    return changes.select(
        *AD_KEYS,
        F.col("report_day").alias("valid_from"),
        F.lead("report_day").over(ad_window).alias("valid_to"),
        "price",
        "price_change",
        (F.col("days_left") - F.lead("days_left", 1, 0).over(ad_window))
        .cast("int")
        .alias("days_seen"),
    )


def days_on_market(
    spark: SparkSession, data_dir: str, max_gap_days: int = 3
) -> DataFrame:
    """Compute days on market per vehicle, across relistings and dealers.

    Observations are sessionized by VIN: one more than ``max_gap_days`` after the last starts a new session.
    """
    observations = materialize(
        filter_valid_vins(cast_listings(read_staged(spark, data_dir, LISTINGS)))
        .groupBy("vin", "report_day", "dealer_id")
        .agg(F.min("price").alias("price"), F.max("deleted").alias("deleted"))
    )
    return (
        with_day_sessions(observations, ["vin"], "report_day", max_gap_days)
        .groupBy("vin", "first_day", "last_day")
        .agg(
            F.expr("datediff(last_day, first_day) + 1 AS days_on_market"),
            F.expr("int(max(days_seen)) AS days_seen"),
            F.count_distinct("dealer_id").alias("dealer_count"),
            F.expr("min(IF(report_day = first_day, price, NULL)) AS first_price"),
            F.expr("min(IF(report_day = last_day, price, NULL)) AS last_price"),
            F.expr("bool_or(report_day = last_day AND deleted) AS ended"),
        )
    )


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each make's survival curve: the share of ads still active by age in days (Kaplan and Meier, 1958).

    An ad is in the risk set only at the ages at which it was observed, so left truncation and right
    censoring do not bias the curve as they would a mean over completed ads.
    """
    daily_ads = keep_first(
        get_ad_records(read_staged(spark, data_dir, LISTINGS)),
        [*AD_KEYS, "report_day"],
        ["row_id"],
    )
    age = F.coalesce(F.when(F.col("deleted"), to_int("deletedage")), "age")
    observations = daily_ads.select(
        normalize_name("vehiclemake").alias("make"), age.alias("age"), "deleted"
    )
    per_age = (
        observations.filter("make IS NOT NULL AND age >= 0")
        .groupBy("make", "age")
        .agg(F.count("*").alias("ads"), F.count_if("deleted").alias("removed"))
        .selectExpr(
            "*",
            "ln(1 - removed / ads) AS log_staying",
            "int(removed = ads) AS none_left",
        )
    )
    survival_expr = "IF(none_left_before + none_left > 0, 0, exp(log_staying_before + log_staying)) AS still_up"
    return running_totals(
        per_age, ["make"], "age", sums=["log_staying", "none_left"]
    ).selectExpr("make", "age", "ads", "removed", survival_expr)


def price_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad's latest price with all other ads for the same make, model and year.

    Peer counts and price sums come from running totals over each market's distinct prices, avoiding a pairwise self-join.
    """
    market_keys = [*NAME_COLUMNS, "model_year"]
    ad_records = with_normalized_names(
        get_ad_records(read_staged(spark, data_dir, LISTINGS)),
        "vehiclemake",
        "vehiclemodel",
    )
    complete_records = with_non_null_column(
        with_price(ad_records.dropna(subset=NAME_COLUMNS)),
        "model_year",
        to_int("vehicleyear"),
    )
    ads = materialize(
        get_latest_ad_records(complete_records).select(*AD_KEYS, *market_keys, "price")
    )
    per_price = ads.groupBy(*market_keys, "price").agg(
        F.count("*").alias("ads"), F.sum("price").alias("asked")
    )
    peer_stats = running_totals(
        per_price, market_keys, "price", sums=["ads", "asked"]
    ).selectExpr(
        *market_keys,
        "price",
        "ads_total - 1 AS peer_count",
        "ads_before AS cheaper_peers",
        "try_divide(double(asked_total - price), ads_total - 1) AS peer_mean",
    )
    return join_summary(ads, peer_stats, [*market_keys, "price"]).selectExpr(
        "*", "price / peer_mean AS price_ratio"
    )
