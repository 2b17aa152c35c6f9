"""Auction reports: odometer rollbacks, relistings, overlapping listings and pricing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.facts import (
    AD_KEYS,
    get_ad_records,
    get_daily_max_readings,
    offers,
    with_mileage,
    with_price,
    filter_valid_vins,
)
from feedhouse.feeds import LISTINGS
from feedhouse.functions.casts import MONEY
from feedhouse.functions.dates import epoch_micros, time_literal
from feedhouse.operators.collapse import keep_first
from feedhouse.operators.intervals import with_overlaps
from feedhouse.operators.joins import as_of_join, join_summary
from feedhouse.operators.ordered import exact_median, with_day_sessions
from feedhouse.plans.context import read_profiles
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.auctions import NULL_TIMESTAMP_SENTINEL
from feedhouse.warehouse.catalog import NAME_COLUMNS

_MARKET_KEY = [*NAME_COLUMNS, "model_year"]


def _read_known_vehicle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_profiles(spark, data_dir).select("vin", *_MARKET_KEY).dropna()
    return offers(read_table(spark, data_dir, "auctions")).join(profiles, "vin")


def odometer_rollbacks(
    spark: SparkSession, data_dir: str, tolerance: int = 1000
) -> DataFrame:
    """Find readings more than ``tolerance`` miles below the vehicle's highest previous reading."""
    preceding_window = (
        Window.partitionBy("vin")
        .orderBy("date_taken")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_peak = F.max(
        F.struct("reading", -F.unix_date("date_taken"), "date_taken")
    ).over(preceding_window)
    return (
        get_daily_max_readings(read_table(spark, data_dir, "odometer"))
        .withColumn("peak", previous_peak)
        .selectExpr(
            "vin",
            "date_taken",
            "reading",
            "peak.reading AS earlier_peak",
            "peak.date_taken AS peak_date",
            "peak.reading - reading AS miles_lost",
        )
        .filter(F.col("miles_lost") > tolerance)
    )


def auction_relistings(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14
) -> DataFrame:
    """Find vehicles relisted at auction within ``max_gap_days``, with the price change over each series of offers."""
    offers_by_location = materialize(
        offers(read_table(spark, data_dir, "auctions"), apart=["location"])
    )
    sessions = with_day_sessions(
        offers_by_location, ["vin"], "sale_date", max_gap_days
    ).filter("days_seen > 1")
    return (
        sessions.withColumnsRenamed(
            {"first_day": "first_date", "last_day": "last_date", "days_seen": "offers"}
        )
        .groupBy("vin", "first_date", "last_date", "offers")
        .agg(
            F.count_distinct("location").alias("location_count"),
            F.expr(
                "min(IF(price IS NULL, NULL, struct(sale_date, price))).price AS first_price"
            ),
            F.expr(
                "min(IF(price IS NULL, NULL, struct(-unix_date(sale_date), price))).price AS last_price"
            ),
        )
        .withColumn("price_change", F.expr("last_price - first_price").cast(MONEY))
    )


def overlapping_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auction slots that overlap another slot for the same vehicle."""
    null_sentinel = time_literal(NULL_TIMESTAMP_SENTINEL)
    valid_auctions = filter_valid_vins(read_table(spark, data_dir, "auctions")).filter(
        F.expr("start_date < end_date")
        & ~null_sentinel.isin(F.col("start_date"), F.col("end_date"))
    )
    slot_key = ["vin", "sale_channel", "location", "start_date", "end_date"]
    slots = (
        valid_auctions.select(*slot_key)
        .fillna("", ["sale_channel", "location"])
        .distinct()
    )
    intervals = slots.withColumns(
        {"opens": epoch_micros("start_date"), "closes": epoch_micros("end_date")}
    )
    return with_overlaps(intervals, "vin").select(
        *slot_key,
        F.col("overlaps").alias("overlapping_slots"),
        F.expr("longest_overlap DIV 1000000 AS longest_overlap_seconds"),
    )


def auction_price_guide(
    spark: SparkSession, data_dir: str, band_miles: int = 25_000
) -> DataFrame:
    """Build a wholesale price guide by make, model, year and mileage band as of the offer date."""
    group_key = [*_MARKET_KEY, "mileage_band"]
    priced_offers = _read_known_vehicle_offers(spark, data_dir).filter(
        "price IS NOT NULL"
    )
    banded_offers = materialize(
        with_mileage(priced_offers, read_table(spark, data_dir, "odometer")).selectExpr(
            "vin",
            "price",
            *_MARKET_KEY,
            f"reading - pmod(reading, {band_miles}) AS mileage_band",
        )
    )
    price_stats = banded_offers.groupBy(*group_key).agg(
        F.count("*").alias("offers"),
        F.count_distinct("vin").alias("vin_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("double(sum(price)) / count(*) AS mean_price"),
    )
    medians = exact_median(
        banded_offers.groupBy(*group_key, "price").count(),
        group_key,
        "price",
        "median_price",
    )
    return join_summary(price_stats, medians, group_key)


def auction_comparables(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Compare each offer's price with recent offers for other vehicles of the same model, within one model year.

    To avoid a pairwise self-join, compute a rolling sum over each market's daily totals and subtract
    the rolling sum of the vehicle's own offers.
    """
    vehicle_offers = materialize(_read_known_vehicle_offers(spark, data_dir))

    def rolling_sum(metric: Column | str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(F.unix_date("sale_date"))
            .rangeBetween(-lookback_days, -1)
        )
        return F.coalesce(F.sum(metric).over(window), F.lit(0))

    comparable_years = F.expr(
        "explode(array(try_subtract(model_year, 1), model_year, try_add(model_year, 1)))"
    )
    market_totals = (
        vehicle_offers.withColumn("model_year", comparable_years)
        .groupBy(*_MARKET_KEY, "sale_date")
        .agg(F.count("price").alias("offers"), F.sum("price").alias("asked"))
        .select(
            *_MARKET_KEY,
            "sale_date",
            *[
                rolling_sum(name, *_MARKET_KEY).alias(name)
                for name in ("offers", "asked")
            ],
        )
    )
    with_vin_totals = vehicle_offers.withColumns(
        {
            "own_offers": rolling_sum(F.expr("int(price IS NOT NULL)"), "vin"),
            "own_asked": rolling_sum("price", "vin"),
        }
    )
    with_comparables = join_summary(
        with_vin_totals, market_totals, [*_MARKET_KEY, "sale_date"]
    ).selectExpr(
        "vin",
        "sale_date",
        "price",
        "offers - own_offers AS comparables",
        "try_divide(double(asked - own_asked), offers - own_offers) AS comparable_mean",
    )
    return with_comparables.selectExpr("*", "price / comparable_mean AS price_ratio")


def auction_to_retail_markup(
    spark: SparkSession, data_dir: str, lookback_days: int = 90
) -> DataFrame:
    """As-of join each ad to the vehicle's latest priced auction offer and compute the elapsed days and markup."""
    ad_records = with_price(
        filter_valid_vins(get_ad_records(read_staged(spark, data_dir, LISTINGS)))
    )
    ads = materialize(
        keep_first(ad_records, AD_KEYS, ["report_day", "row_id"]).selectExpr(
            *AD_KEYS, "vin", "report_day AS first_day", "price AS retail_price"
        )
    )
    priced_offers = offers(read_table(spark, data_dir, "auctions")).filter(
        "price IS NOT NULL"
    )
    latest_offers = as_of_join(
        ads.select("vin", "first_day").distinct(),
        priced_offers,
        "vin",
        "first_day",
        "sale_date",
    )
    recent_offers = latest_offers.filter(
        F.datediff("first_day", "sale_date") <= lookback_days
    )
    return join_summary(ads, recent_offers, ["vin", "first_day"]).selectExpr(
        *ads.columns,
        "sale_date",
        "price AS auction_price",
        "datediff(first_day, sale_date) AS days_between",
        f"CAST(retail_price - price AS {MONEY}) AS markup",
        "double(retail_price - price) / price AS markup_ratio",
    )
