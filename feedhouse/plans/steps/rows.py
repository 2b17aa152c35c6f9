"""Plan steps that flatten vendor response pages into rows and conform them to table schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS
from feedhouse.operators.columns import drop_repeated_columns, stringify
from feedhouse.plans.context import (
    RUN_TIME,
    read_auction_listings,
    read_landing,
    read_successful_pages,
)
from feedhouse.sources.pages import with_entry_counts
from feedhouse.sources.records import (
    auction_records,
    listing_entries,
    listing_records,
    vin_stats_records,
)
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.warehouse.auctions import extract_readings
from feedhouse.warehouse.catalog import (
    entry_defaults,
    get_distinct_names,
    with_normalized_names,
)
from feedhouse.warehouse.landing import with_lineage
from feedhouse.warehouse.store import Run


def json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor response's entry count, or null if it is invalid JSON or lacks the feed's envelope."""
    return with_entry_counts(read_table(spark, data_dir, "feed_pages")).select(
        "page_id", "feed", "entries"
    )


def flatten_auction_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful auction pages into rows, prior to staging."""
    return auction_records(read_successful_pages(spark, data_dir, AUCTIONS))


def flatten_listing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful listing pages into rows, prior to staging."""
    return listing_records(read_successful_pages(spark, data_dir, LISTINGS))


def flatten_vin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful VIN statistics pages into rows, keeping all extra fields, including null ones."""
    return vin_stats_records(read_successful_pages(spark, data_dir, VIN_STATS))


def filter_incomplete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listing entries that have vehicle info and flag whether each has a contact summary."""
    entries = listing_entries(read_successful_pages(spark, data_dir, LISTINGS))
    return entries.selectExpr(
        "page_id", "position", "entry.contactSummary IS NOT NULL AS has_counts"
    )


def stamp_lineage(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the landing lineage columns (source and load timestamp) to staged VIN statistics."""
    return with_lineage(
        read_staged(spark, data_dir, VIN_STATS), VIN_STATS.name, Run(run_time)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename staged VIN statistics columns to match the landing schema."""
    return read_staged(spark, data_dir, VIN_STATS).withColumnsRenamed(
        dict(VIN_STATS.landing_names)
    )


def select_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Select the landing columns from staged VIN statistics, in schema order."""
    return read_landing(spark, data_dir, VIN_STATS, Run(run_time))


def require_not_null(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Extract odometer readings from auction listings where both VIN and mileage are non-null."""
    return extract_readings(read_auction_listings(spark, data_dir, Run(run_time)))


def audit_columns(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return distinct listing makes and models with the type code and audit timestamps for a new catalog entry."""
    normalized_listings = with_normalized_names(
        read_staged(spark, data_dir, LISTINGS), "vehiclemake", "vehiclemodel"
    )
    return get_distinct_names(normalized_listings).withColumns(
        entry_defaults(Run(run_time))
    )


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicles to their models, keeping the vehicle's copy of each duplicate audit column."""
    vehicles = read_table(spark, data_dir, "vehicles")
    models = read_table(spark, data_dir, "car_model")
    return drop_repeated_columns(
        vehicles.join(models, vehicles["model_id"] == models["id_car_model"])
    )


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all odometer columns to strings, preserving nulls, to match the history table format."""
    return stringify(read_table(spark, data_dir, "odometer"))
