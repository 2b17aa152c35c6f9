"""Plan steps for row-level cleaning and casting of feed values.

Like the loads, the cast steps use only valid batches and fail on an invalid value rather than silently ignoring it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.feeds import AUCTIONS, LISTINGS
from feedhouse.functions import condition, text
from feedhouse.functions.casts import (
    AMOUNT,
    BOOLEAN,
    INTEGER,
    LONG,
    SALE_DATE,
    TIME,
    TextType,
    to_boolean,
    to_long,
)
from feedhouse.plans.context import RUN_TIME, read_successful_pages
from feedhouse.sources.records import auction_records
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.sources.vendor_requests import request_date_fields
from feedhouse.warehouse.auctions import LISTING_KEY_COLUMNS, listing_key
from feedhouse.warehouse.catalog import NAME_COLUMNS, with_normalized_names
from feedhouse.warehouse.quarantine import filter_valid_batches
from feedhouse.warehouse.store import Run


def scrub_text(spark: SparkSession, data_dir: str, delimiter: str = ",") -> DataFrame:
    """Sanitize each vendor response body into a single-line field that is safe to write to a delimited log."""
    return read_table(spark, data_dir, "feed_pages").select(
        "page_id", text.sanitize_text("body", delimiter).alias("body")
    )


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing row's make and model for catalog lookups."""
    return with_normalized_names(
        read_staged(spark, data_dir, LISTINGS), "vehiclemake", "vehiclemodel"
    ).select("row_id", *NAME_COLUMNS)


def join_image_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each auction entry's image URLs into a delimited string."""
    return auction_records(read_successful_pages(spark, data_dir, AUCTIONS)).select(
        "page_id", "position", "images"
    )


def join_seller_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each auction entry's seller types into a delimited string."""
    return auction_records(read_successful_pages(spark, data_dir, AUCTIONS)).select(
        "page_id", "position", "seller_types"
    )


def split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each auction report's delimited image URLs into an array."""
    return read_staged(spark, data_dir, AUCTIONS).select(
        "row_id", text.split_list("images").alias("images")
    )


def array_first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null image URL of each stored auction listing."""
    cover_image = text.first_non_null("images").alias("cover_image")
    return read_table(spark, data_dir, "auctions").select(
        "auction_id", "vin", cover_image
    )


def _typed_auction_columns(
    spark: SparkSession, data_dir: str, *text_types: TextType
) -> DataFrame:
    reports = filter_valid_batches(
        read_staged(spark, data_dir, AUCTIONS), AUCTIONS.typed
    )
    cast_columns = [
        text_type.require(name).alias(name)
        for name, text_type in AUCTIONS.typed.items()
        if text_type in text_types
    ]
    return reports.select("row_id", *cast_columns)


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each auction report's mileage and year columns to integers."""
    return _typed_auction_columns(spark, data_dir, INTEGER, LONG)


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each auction report's yes/no fields to booleans, accepting multiple spellings."""
    return _typed_auction_columns(spark, data_dir, BOOLEAN)


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each auction report's buy-now price to an amount with two decimal places."""
    return _typed_auction_columns(spark, data_dir, AMOUNT)


def cast_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each auction report's start and end times to local timestamps."""
    return _typed_auction_columns(spark, data_dir, TIME)


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each auction report's sale date from month/day/year format."""
    return _typed_auction_columns(spark, data_dir, SALE_DATE)


def request_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date fields needed to replay each fetched page's request."""
    fields = request_date_fields("request_date")
    return (
        read_table(spark, data_dir, "feed_pages")
        .withColumns(fields)
        .select("page_id", *fields)
    )


def odometer_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each auction report's odometer reading to miles, keeping the original unit column."""
    reading = condition.odometer_miles(to_long("mileage"), "odometer_units").alias(
        "reading"
    )
    return read_staged(spark, data_dir, AUCTIONS).select(
        "row_id", "odometer_units", reading
    )


def flag_to_date(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Map each auction report's frame damage and salvage title flags to the run date if set, otherwise null."""
    flags = {
        "frame_damage": condition.is_flagged("frame_damage"),
        "salvage_title": to_boolean("salvage"),
    }
    date_columns = [
        condition.date_if_flagged(flag, run_time.date()).alias(name)
        for name, flag in flags.items()
    ]
    return read_staged(spark, data_dir, AUCTIONS).select("row_id", *date_columns)


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each auction report's prior paint flag to a boolean."""
    has_prior_paint = condition.is_flagged("prior_paint").alias("prior_paint")
    return read_staged(spark, data_dir, AUCTIONS).select("row_id", has_prior_paint)


def coalesce_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored auction listing's key, with nulls replaced by sentinel values."""
    return (
        read_table(spark, data_dir, "auctions")
        .select(*listing_key())
        .toDF(*LISTING_KEY_COLUMNS)
    )


def run_clock(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the run's shared load timestamp and date, plus the days since staging, for each auction report."""
    timestamped_reports = read_staged(spark, data_dir, AUCTIONS).withColumns(
        Run(run_time).stamp("loaded_at")
    )
    days_waited_expr = "datediff(date(loaded_at), date(staged_at)) AS days_waited"
    return timestamped_reports.selectExpr(
        "row_id", "loaded_at", "date(loaded_at) AS load_day", days_waited_expr
    )
