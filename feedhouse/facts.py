"""Cleaned views of the raw tables, shared by reports and models.

The feeds contain duplicates and the warehouse enforces no key constraints, so each view deduplicates first.
The grain is one row per vehicle or ad per day, which bounds downstream window partitions by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.casts import to_day, to_int, to_price
from feedhouse.functions.text import normalize_name
from feedhouse.functions.vin import proper_vin
from feedhouse.operators.collapse import keep_first, first_row_aggs
from feedhouse.operators.columns import with_non_null_column
from feedhouse.operators.joins import as_of_join
from feedhouse.warehouse.catalog import normalize_makes

AD_KEYS = ["dealer_id", "classifiedadid"]

_AD_COUNTS = {
    "srp": "searchviews",
    "vdp": "detailviews",
    "contacts": "totalcontacts",
    "photos": "numberofphotos",
    "age": "currentage",
}


def filter_valid_vins(df: DataFrame) -> DataFrame:
    """Normalize ``vin`` and keep only the rows where it is valid."""
    return with_non_null_column(df, "vin", proper_vin("vin"))


def with_report_day(df: DataFrame) -> DataFrame:
    """Parse ``report_date`` into the date column ``report_day``, dropping rows without a valid date."""
    return with_non_null_column(df, "report_day", to_day("report_date"))


def with_price(listings: DataFrame) -> DataFrame:
    """Parse ``listingprice`` into the decimal column ``price``, dropping rows without a valid price."""
    return with_non_null_column(listings, "price", to_price("listingprice"))


def cast_listings(listings: DataFrame) -> DataFrame:
    """Add ``price``, integer counts and a ``deleted`` flag, keeping only listings with a valid report date."""
    count_cols = {name: to_int(column) for name, column in _AD_COUNTS.items()}
    state_cols = {
        "price": to_price("listingprice"),
        "deleted": F.expr("vehiclestatus <=> 'Deleted'"),
    }
    return with_report_day(listings).withColumns(count_cols | state_cols)


def get_ad_records(listings: DataFrame) -> DataFrame:
    """Return the :func:`cast_listings` rows that have a non-null ad id."""
    return cast_listings(listings).filter("classifiedadid IS NOT NULL")


def get_latest_ad_records(ads: DataFrame) -> DataFrame:
    """Return the record with the latest report day for each ad, breaking ties by earliest arrival."""
    with_sort_key = ads.withColumn("_days_back", -F.unix_date("report_day"))
    return keep_first(with_sort_key, AD_KEYS, ["_days_back", "row_id"]).drop(
        "_days_back"
    )


def ad_days(listings: DataFrame) -> DataFrame:
    """Return the price, counts and ``deleted`` flag per ad and day, taken from the first row received."""
    aggs = first_row_aggs(["price", "deleted", *_AD_COUNTS], "row_id")
    return get_ad_records(listings).groupBy(*AD_KEYS, "report_day").agg(*aggs)


def view_rows(views: DataFrame) -> DataFrame:
    """Return the page view records with a valid VIN and a non-null timestamp, adding the date as ``view_day``."""
    dated_views = views.filter("date_occurred IS NOT NULL").withColumn(
        "view_day", F.expr("date(date_occurred)")
    )
    return filter_valid_vins(dated_views)


def get_daily_views(views: DataFrame) -> DataFrame:
    """Return ``vdp`` and ``srp`` per VIN, source and day, taken from the first row stored."""
    return (
        view_rows(views)
        .groupBy("vin", "source", "view_day")
        .agg(*first_row_aggs(["vdp", "srp"], "id"))
    )


def offers(auctions: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Return one row per VIN and sale date with the lowest positive buy-now ``price``, or null if there is none.

    ``apart`` lists additional grouping columns.
    """
    valid_auctions = filter_valid_vins(auctions).filter("sale_date IS NOT NULL")
    return valid_auctions.groupBy("vin", "sale_date", *apart).agg(
        F.expr("min(buy_now_price) FILTER (WHERE buy_now_price > 0) AS price")
    )


def get_daily_max_readings(odometer: DataFrame) -> DataFrame:
    """Return the maximum odometer ``reading`` per VIN and day."""
    valid_readings = filter_valid_vins(odometer).filter("date_taken IS NOT NULL")
    return valid_readings.groupBy("vin", "date_taken").agg(
        F.max("reading").alias("reading")
    )


def with_mileage(offers_df: DataFrame, odometer: DataFrame) -> DataFrame:
    """Join :func:`offers` to each vehicle's latest ``reading`` as of the sale date; null if there is none."""
    return as_of_join(
        offers_df, get_daily_max_readings(odometer), "vin", "sale_date", "date_taken"
    )


def with_catalog_names(
    vehicles: DataFrame, makes: DataFrame, models: DataFrame
) -> DataFrame:
    """Look up the normalized ``make`` and ``model`` by ``model_id``; both are null if there is no match.

    The two dimension tables are joined separately so that the planner can use each table's size statistics.
    """
    dim = models.select(
        F.col("id_car_model").alias("model_id"),
        "id_car_make",
        normalize_name("name").alias("model"),
    )
    return (
        vehicles.join(dim, "model_id", "left")
        .join(normalize_makes(makes), "id_car_make", "left")
        .withColumn("model", F.expr("IF(make IS NULL, NULL, model)"))
        .drop("id_car_make")
    )


def build_vehicle_profiles(
    vehicles: DataFrame, makes: DataFrame, models: DataFrame
) -> DataFrame:
    """Deduplicate vehicles by valid VIN, keeping the lowest raw VIN, and add catalog names and a ``damaged`` flag."""
    deduped = keep_first(
        filter_valid_vins(vehicles.withColumn("spelling", F.col("vin"))),
        ["vin"],
        ["spelling"],
    )
    is_damaged = F.expr("frame_damage IS NOT NULL OR salvage_title IS NOT NULL")
    return with_catalog_names(deduped, makes, models).withColumn("damaged", is_damaged)
