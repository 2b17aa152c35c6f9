"""Consolidate auction reports into listings and identify new listings and odometer readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import (
    AUCTIONS,
    LISTING_DETAILS,
    LISTING_KEYS,
    arrival_order_columns,
)
from feedhouse.functions.condition import is_flagged, date_if_flagged, odometer_miles
from feedhouse.functions.dates import time_literal
from feedhouse.functions.text import split_list
from feedhouse.operators.collapse import (
    aggregate_by_key,
    min_order_key,
    first_non_null_aggs,
)
from feedhouse.operators.columns import transform_columns
from feedhouse.operators.joins import filter_first_inserts, prune_by_dates
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.storage.table import Table
from feedhouse.warehouse.store import Run

# Placeholder for a null auction start or end time.
NULL_TIMESTAMP_SENTINEL = datetime(2020, 1, 1)

_STRING_KEY_COLUMNS = ("auction_id", "vin", "sale_channel", "location")
_TIMESTAMP_KEY_COLUMNS = ("start_date", "end_date")
LISTING_KEY_COLUMNS = _STRING_KEY_COLUMNS + _TIMESTAMP_KEY_COLUMNS

# Maps auction feed column names to their warehouse names, where they differ.
WAREHOUSE_COLUMN_MAPPING = {
    "engine": "engine_description",
    "has_air_conditioning": "has_air_conditioner",
    "interior_type": "int_upholstery",
    "make_id": "make",
    "mileage": "reading",
    "model_id": "model",
    "pickup_location_state": "pickup_state",
    "pickup_location_zip": "pickup_zip",
    "salvage": "salvage_title",
    "seller_types": "seller_type",
    "auction_end_date": "end_date",
    "auction_location": "location",
    "auction_start_date": "start_date",
    "channel": "sale_channel",
    "vehicle_sale_url": "url",
}


def merge_reports(reports: DataFrame) -> DataFrame:
    """Merge reports into one string-typed row per batch and listing, taking each detail's first non-null value.

    ``first_arrival`` identifies the listing's first report. Keys are compared as raw strings, so the same date
    in two formats produces two listings.
    """
    order_by = arrival_order_columns(reports)
    detail_aggs = first_non_null_aggs(LISTING_DETAILS, order_by)
    return aggregate_by_key(
        reports,
        ["batch_id", *LISTING_KEYS],
        min_order_key(order_by).alias("first_arrival"),
        *detail_aggs
    )


def consolidate_listings(reports: DataFrame, run: Run) -> DataFrame:
    """Convert reports from valid batches to typed listings with warehouse column names."""
    typed = transform_columns(
        merge_reports(reports),
        {name: field_type.parse for name, field_type in AUCTIONS.typed.items()},
    )
    derived_cols = {
        "images": split_list("images"),
        "mileage": odometer_miles(F.col("mileage"), "odometer_units"),
        "frame_damage": date_if_flagged(is_flagged("frame_damage"), run.time.date()),
        "salvage": date_if_flagged(F.col("salvage"), run.time.date()),
        "prior_paint": is_flagged("prior_paint"),
    }
    return (
        typed.withColumns(derived_cols)
        .drop("odometer_units")
        .withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    )


def listing_key() -> list[Column]:
    """Return the listing deduplication key, with nulls coalesced to an empty string or the sentinel timestamp."""
    string_keys = [F.coalesce(name, F.lit("")) for name in _STRING_KEY_COLUMNS]
    timestamp_keys = [
        F.coalesce(name, time_literal(NULL_TIMESTAMP_SENTINEL))
        for name in _TIMESTAMP_KEY_COLUMNS
    ]
    return string_keys + timestamp_keys


def reading_key() -> list[Column]:
    """Return the odometer deduplication key: the case-insensitive VIN and the reading date."""
    return [F.upper("vin"), F.col("date_taken")]


def extract_readings(listings: DataFrame) -> DataFrame:
    """Extract odometer readings dated by sale date, skipping listings with a null VIN or reading."""
    readings = listings.selectExpr(
        "first_arrival", "batch_id", "vin", "reading", "sale_date AS date_taken"
    )
    return readings.dropna(subset=["vin", "reading"])


def get_new_readings(listings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``odometer`` rows to insert. Duplicates within a batch and readings with a null date are kept."""
    readings = extract_readings(listings)
    candidates = prune_by_dates(existing, readings.select("date_taken"), "date_taken")
    return filter_first_inserts(readings, reading_key(), "batch_id", candidates)


def with_end_day(auctions: DataFrame) -> DataFrame:
    """Add ``end_day`` for data skipping, which Spark supports on dates but not on timestamps without a time zone."""
    return auctions.withColumn(
        "end_day",
        F.coalesce("end_date", time_literal(NULL_TIMESTAMP_SENTINEL)).cast("date"),
    )


def get_candidate_auctions(auctions: Table, listings: DataFrame) -> DataFrame:
    """Return the existing auctions that end on the same days as ``listings`` and could therefore match them."""
    days = with_end_day(listings).select("end_day")
    return prune_by_dates(
        auctions.read(lineage={"end_day": "date"}), days, "end_day", "end_date"
    )


def get_new_auctions(listings: DataFrame, auctions: Table, run: Run) -> DataFrame:
    """Return the ``auctions`` rows to insert: listings with a new key, without exact duplicates within a batch."""
    incoming = listings.withColumns(run.stamp("created_at")).select(
        "batch_id", *WAREHOUSE_TABLES["auctions"]
    )
    return with_end_day(
        filter_first_inserts(
            incoming,
            listing_key(),
            "batch_id",
            get_candidate_auctions(auctions, incoming),
        ).distinct()
    )
