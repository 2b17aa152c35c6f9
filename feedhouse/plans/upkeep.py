"""Maintenance jobs that complement the insert-only loads: corrections, backfill planning and current state."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import with_report_day
from feedhouse.feeds import AUCTIONS, LISTINGS, VIN_STATS
from feedhouse.functions.dates import explode_date_range
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import sessionize_days
from feedhouse.plans.context import (
    FIRST_DAY,
    LAST_DAY,
    RUN_TIME,
    create_scratch_warehouse,
    read_landing,
    split_by_week,
)
from feedhouse.sources.pages import REQUEST_KEY, validate_requests
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.scratch import materialize, new_scratch_path
from feedhouse.warehouse.inventory import (
    get_active_ads,
    inventory_table,
    merge_inventory,
)
from feedhouse.warehouse.quarantine import filter_valid_batches
from feedhouse.warehouse.store import Run
from feedhouse.warehouse.vehicles import DESCRIPTION_COLUMNS, fill_descriptions
from feedhouse.warehouse.views import upsert_views


def upsert_view_corrections(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the statistics feed's latest counts into ``vehicle_views`` and return the inserts and updates."""
    landing = filter_valid_batches(
        read_landing(spark, data_dir, VIN_STATS, Run(run_time)), VIN_STATS.landing_types
    )
    changes = upsert_views(
        create_scratch_warehouse(spark, data_dir)["vehicle_views"], landing, VIN_STATS
    )
    return changes.select(
        "row_id",
        "id",
        "change_kind",
        "vin",
        "date_occurred",
        "old_vdp",
        "old_srp",
        "vdp",
        "srp",
    )


def enrich_vehicles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fill null description columns of stored vehicles from auction reports and return the updated rows."""
    vehicles = create_scratch_warehouse(spark, data_dir)["vehicles"]
    enriched = fill_descriptions(
        vehicles, read_staged(spark, data_dir, AUCTIONS), Run(run_time)
    )
    return enriched.select(
        "vin", *DESCRIPTION_COLUMNS, "columns_filled", "date_updated"
    )


def current_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged listings into an inventory table one week at a time and return the active ads."""
    inventory = inventory_table(spark, new_scratch_path(spark, "inventory"))
    for weekly_listings in split_by_week(read_staged(spark, data_dir, LISTINGS)):
        merge_inventory(inventory, weekly_listings)
    return get_active_ads(inventory)


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find the contiguous date ranges with no data for each feed and dealer in ``dealers``, for backfilling.

    A day counts as covered if it has a staged row or a successful request, even one that returned no records.
    """
    feeds = (LISTINGS, VIN_STATS)
    dealer_key = ["feed", "dealer_id"]
    is_retail = F.col("feed").isin([feed.name for feed in feeds])
    pages = (
        read_table(spark, data_dir, "feed_pages")
        .filter(is_retail)
        .withColumnRenamed("request_date", "report_day")
    )
    dealers = read_table(spark, data_dir, "dealers").filter(is_retail)

    expected = dealers.select(
        *dealer_key,
        explode_date_range(first_day, last_day).alias("report_day"),
        F.lit(False).alias("covered")
    )
    coverage_sources = [
        pages.join(
            validate_requests(pages, feeds).successful(), REQUEST_KEY, "left_semi"
        ),
        *[
            with_report_day(read_staged(spark, data_dir, feed)).withColumn(
                "feed", F.lit(feed.name)
            )
            for feed in feeds
        ],
    ]
    covered = [
        df.select(*dealer_key, "report_day", F.lit(True).alias("covered"))
        for df in coverage_sources
    ]
    coverage = (
        stack([expected, *covered])
        .groupBy(*dealer_key, "report_day")
        .agg(F.max("covered").alias("covered"))
    )
    gaps = materialize(
        sessionize_days(
            coverage.filter("NOT covered").drop("covered"),
            dealer_key,
            "report_day",
            longest_step=1,
        )
    )

    attempts = join_summary(
        pages.select(*dealer_key, "report_day", "batch_id"),
        gaps,
        [*dealer_key, "report_day"],
    )
    return (
        stack([gaps, attempts])
        .groupBy(
            *dealer_key,
            "first_day",
            "last_day",
            F.col("days_seen").cast("int").alias("missing_days")
        )
        .agg(F.count_distinct("batch_id").alias("failed_requests"))
    )
