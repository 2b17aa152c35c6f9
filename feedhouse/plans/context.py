"""Shared job helpers: default dates, input readers and scratch warehouse setup."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import build_vehicle_profiles, with_catalog_names
from feedhouse.feeds import AUCTIONS, FEEDS, Feed
from feedhouse.functions.dates import week_start
from feedhouse.functions.text import normalize_name
from feedhouse.operators.columns import stack
from feedhouse.sources.drop_folder import restore_files
from feedhouse.sources.pages import validate_requests
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import new_scratch_path
from feedhouse.warehouse.auctions import consolidate_listings
from feedhouse.warehouse.landing import to_landing
from feedhouse.warehouse.quarantine import filter_valid_batches
from feedhouse.warehouse.store import Run, Warehouse

# Default reporting month and run timestamp, which callers can override. Fixed values keep
# job results reproducible.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 31)
RUN_TIME = datetime(2024, 2, 1)

_VEHICLE_TABLES = ("vehicles", "car_make", "car_model")


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded from the tables in ``data_dir``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), seed_dir=data_dir)


def create_scratch_drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Create a drop folder in shared scratch space, populated from the ``dropped_files`` table."""
    drop_dir = new_scratch_path(spark, "drop")
    restore_files(read_table(spark, data_dir, "dropped_files"), drop_dir)
    return drop_dir


def read_landing(spark: SparkSession, data_dir: str, feed: Feed, run: Run) -> DataFrame:
    """Read a feed's staged table and convert it to the landing schema that the loads expect."""
    return to_landing(read_staged(spark, data_dir, feed), feed, run)


def read_auction_listings(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Read the valid staged auction batches and consolidate them into typed listings."""
    return consolidate_listings(
        filter_valid_batches(read_staged(spark, data_dir, AUCTIONS), AUCTIONS.typed),
        run,
    )


def read_successful_pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the pages fetched by a feed's successful requests."""
    return validate_requests(
        read_table(spark, data_dir, "feed_pages"), [feed]
    ).usable_pages()


def read_feed_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``feed`` and normalised ``vin`` of every staged row with a non-null VIN."""
    return stack(
        read_staged(spark, data_dir, feed)
        .filter("vin IS NOT NULL")
        .select(F.lit(name).alias("feed"), normalize_name("vin").alias("vin"))
        for name, feed in FEEDS.items()
    )


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vehicle profile per valid VIN, including its catalog names."""
    return build_vehicle_profiles(
        *[read_table(spark, data_dir, name) for name in _VEHICLE_TABLES]
    )


def read_vehicle_names(warehouse: Warehouse) -> DataFrame:
    """Return each VIN with its make, model and year, using the spelling currently stored in the warehouse."""
    vehicles = with_catalog_names(*[warehouse[name].read() for name in _VEHICLE_TABLES])
    return vehicles.select("vin", "make", "model", "model_year")


def split_by_period(staged_df: DataFrame, period: Column) -> list[DataFrame]:
    """Split staged rows into one batch per staging ``period``, oldest first.

    Each batch also filters on its ``row_id`` range, so the scan can skip the files of other batches.
    """
    id_ranges = (
        staged_df.groupBy(period).agg(F.min("row_id"), F.max("row_id")).collect()
    )
    predicates = [
        F.col("row_id").between(start, end) & (period == value)
        for value, start, end in sorted(id_ranges)
    ]
    return [staged_df.filter(predicate) for predicate in predicates] or [staged_df]


def split_by_week(staged_df: DataFrame) -> list[DataFrame]:
    """Split staged rows into one batch per staging week, oldest first."""
    return split_by_period(staged_df, week_start(F.expr("date(staged_at)")))
