"""Plan steps for warehouse anti-joins, catalog lookups, aggregation and deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS, ad_days
from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS, Feed
from feedhouse.operators.collapse import max_aggs, keep_first, collect_ordered_values
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary, filter_new_records
from feedhouse.operators.ordered import next_available_id, number_rows
from feedhouse.plans.context import (
    RUN_TIME,
    create_scratch_warehouse,
    read_auction_listings,
    read_landing,
)
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.auctions import (
    LISTING_KEY_COLUMNS,
    merge_reports,
    listing_key,
    reading_key,
    extract_readings,
)
from feedhouse.warehouse.catalog import (
    NAME_COLUMNS,
    get_catalog_entries,
    get_catalog_ids,
    get_make_ids,
    with_catalog_ids,
    with_normalized_names,
)
from feedhouse.warehouse.store import Run
from feedhouse.warehouse.vehicles import (
    DATED_ATTRIBUTES,
    DESCRIPTION_COLUMNS,
    FLAG_COLUMNS,
    extract_vehicle_attributes,
)
from feedhouse.warehouse.views import VIEW_KEY, extract_views, get_candidate_views


def _catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "car_make"), read_table(
        spark, data_dir, "car_model"
    )


def _read_auction_make_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_normalized_names(
        read_staged(spark, data_dir, AUCTIONS), "make_id", "model_id"
    ).select("row_id", *NAME_COLUMNS)


def anti_join_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing rows whose VIN has no exact match in the vehicles table."""
    listings = read_staged(spark, data_dir, LISTINGS).select("row_id", "vin")
    return filter_new_records(
        listings, read_table(spark, data_dir, "vehicles"), ["vin"]
    )


def anti_join_scoped(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Anti-join VIN statistics against stored views on VIN and date, ignoring views from the other source."""
    incoming_views = extract_views(
        read_landing(spark, data_dir, VIN_STATS, Run(run_time)), VIN_STATS
    )
    existing_views = get_candidate_views(
        create_scratch_warehouse(spark, data_dir)["vehicle_views"],
        incoming_views,
        VIN_STATS,
    )
    return filter_new_records(incoming_views, existing_views, VIEW_KEY).select(
        "row_id", *VIEW_KEY
    )


def anti_join_normalized(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Anti-join auction readings against the odometer table on case-insensitive VIN and date."""
    readings = extract_readings(read_auction_listings(spark, data_dir, Run(run_time)))
    return filter_new_records(
        readings, read_table(spark, data_dir, "odometer"), reading_key()
    )


def anti_join_sentinel(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return auction listings whose key is not yet stored, treating null and empty key values as equal."""
    listings = read_auction_listings(spark, data_dir, Run(run_time)).select(
        "first_arrival", *LISTING_KEY_COLUMNS
    )
    return filter_new_records(
        listings, read_table(spark, data_dir, "auctions"), listing_key()
    )


def lookup_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the make ID for each auction report whose make is in the catalog."""
    return join_summary(
        _read_auction_make_models(spark, data_dir),
        get_make_ids(read_table(spark, data_dir, "car_make")),
        ["make"],
    )


def make_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog model with its make and stored vehicle count."""
    vehicle_counts = (
        read_table(spark, data_dir, "vehicles")
        .groupBy(F.col("model_id").alias("id_car_model"))
        .count()
    )
    entries = get_catalog_entries(*_catalog(spark, data_dir))
    return entries.join(vehicle_counts, "id_car_model", "left").selectExpr(
        *entries.columns, "coalesce(count, 0) AS vehicles"
    )


def lookup_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the make and model IDs for each auction report whose make and model are both in the catalog."""
    matched_reports = with_catalog_ids(
        _read_auction_make_models(spark, data_dir), *_catalog(spark, data_dir)
    )
    return matched_reports.select("row_id", "id_car_make", "id_car_model")


def resolve_auction_vehicles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return distinct vehicle attributes from auction listings whose make and model are in the catalog."""
    catalog_ids = materialize(get_catalog_ids(*_catalog(spark, data_dir)))
    vehicle_attributes = extract_vehicle_attributes(
        read_auction_listings(spark, data_dir, Run(run_time)), catalog_ids
    )
    return vehicle_attributes.select(
        "vin",
        "make_id",
        "model_id",
        *DESCRIPTION_COLUMNS,
        *FLAG_COLUMNS,
        *DATED_ATTRIBUTES
    ).distinct()


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential view IDs to all staged VIN statistics in arrival order, starting after the highest stored ID."""
    first_id = next_available_id(
        read_table(spark, data_dir, "vehicle_views").select("id")
    )
    return number_rows(
        read_staged(spark, data_dir, VIN_STATS).select("row_id"),
        "id",
        ["row_id"],
        first_id,
    )


def collect_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each ad's non-null prices in date order, keeping duplicates. Arrays are bounded at one price per day."""
    daily_listings = ad_days(read_staged(spark, data_dir, LISTINGS))
    return daily_listings.groupBy(*AD_KEYS).agg(
        collect_ordered_values("price", "report_day").alias("prices")
    )


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge auction reports by batch and listing, taking each column's first non-null value before casting."""
    return merge_reports(read_staged(spark, data_dir, AUCTIONS))


def max_per_column(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate auction listings by VIN, taking the maximum of each description, damage date and year column."""
    listings = read_auction_listings(spark, data_dir, Run(run_time))
    return listings.groupBy("vin").agg(
        *max_aggs(DESCRIPTION_COLUMNS + DATED_ATTRIBUTES)
    )


def any_true(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each VIN's air conditioning and prior paint flags, each true if any of its auction listings sets it."""
    return (
        read_auction_listings(spark, data_dir, Run(run_time))
        .groupBy("vin")
        .agg(*max_aggs(FLAG_COLUMNS))
    )


def _read_deduplicated(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return keep_first(read_staged(spark, data_dir, feed), feed.history_key, ["row_id"])


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate VIN statistics by dealer, date and VIN, keeping the entire first row."""
    return _read_deduplicated(spark, data_dir, VIN_STATS)


def dedup_whole_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings on all data columns, keeping the first row."""
    return _read_deduplicated(spark, data_dir, LISTINGS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct stored odometer readings, since loads can insert exact duplicates."""
    return read_table(spark, data_dir, "odometer").distinct()


def union_by_name(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Union VIN statistics and listing landing rows by name, filling missing listing-only columns with nulls."""
    return stack(
        read_landing(spark, data_dir, feed, Run(run_time))
        for feed in (VIN_STATS, LISTINGS)
    ).drop("batch_id")
