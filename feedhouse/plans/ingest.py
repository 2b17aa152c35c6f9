"""Ingestion jobs: request planning, page validation and flattening, staging and landing."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.feeds import LISTINGS, VIN_STATS, Feed
from feedhouse.operators.joins import join_summary
from feedhouse.plans.context import (
    FIRST_DAY,
    LAST_DAY,
    RUN_TIME,
    create_scratch_drop_folder,
    create_scratch_warehouse,
    read_successful_pages,
)
from feedhouse.session import run_concurrently
from feedhouse.sources.delimited import read_dealer_files, stage_rows
from feedhouse.sources.drop_folder import find_files, list_files
from feedhouse.sources.pages import validate_requests
from feedhouse.sources.records import listing_records, vin_stats_records
from feedhouse.sources.stock_lists import StagedStockLists
from feedhouse.sources.tables import repartition_if_small, read_table
from feedhouse.sources.vendor_requests import plan_requests
from feedhouse.storage.scratch import materialize, new_scratch_path
from feedhouse.warehouse.landing import land_files
from feedhouse.warehouse.store import Run
from feedhouse.warehouse.sync import record_failures


def request_fanout(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Expand the dealer lists into ordered vendor requests for a date range."""
    return plan_requests(read_table(spark, data_dir, "dealers"), first_day, last_day)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each vendor request's responses and store usable pages and failed requests separately."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    validated = validate_requests(read_table(spark, data_dir, "feed_pages"))
    run_concurrently(
        spark,
        lambda: warehouse.pages().append(validated.usable_pages()),
        lambda: record_failures(warehouse, validated, "validation"),
    )
    return validated.outcomes()


def extract_listing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the listing reports into staged files per dealer and return their contents."""
    records = materialize(
        listing_records(read_successful_pages(spark, data_dir, LISTINGS))
    )
    path = create_scratch_warehouse(spark, data_dir).staging_path(LISTINGS)
    return read_dealer_files(
        stage_rows(records, path, LISTINGS.delimiter, per_dealer=True)
    )


def extract_vin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the VIN statistics, including any extra fields, into staged files per dealer."""
    records = materialize(
        vin_stats_records(read_successful_pages(spark, data_dir, VIN_STATS))
    )
    path = create_scratch_warehouse(spark, data_dir).staging_path(VIN_STATS)
    stage_rows(records, path, VIN_STATS.delimiter, per_dealer=True)
    return records.withColumn(
        "extras", F.filter("extras", lambda extra: extra["field_value"].isNotNull())
    )


def _land_feed(
    spark: SparkSession, data_dir: str, feed: Feed, run_time: datetime
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged = repartition_if_small(
        read_table(spark, data_dir, f"staged_{feed.name}"), "row_id"
    )
    files = stage_rows(staged, warehouse.staging_path(feed), feed.delimiter)
    return land_files(
        warehouse.landing(feed), files.folders(), feed, Run(run_time)
    ).drop("batch_id")


def land_listing_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage listing rows as files and load them into the string-typed landing table."""
    return _land_feed(spark, data_dir, LISTINGS, run_time)


def land_vin_stats(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stage VIN statistics and their extra fields as files, then load the landing table from those files."""
    return _land_feed(spark, data_dir, VIN_STATS, run_time)


def ingest_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a drop folder's ISO-8859-1 files to sanitized UTF-8 files and return their records."""
    staged = StagedStockLists(spark, new_scratch_path(spark, "stock-lists"))
    staged.replace(find_files(spark, create_scratch_drop_folder(spark, data_dir)))
    return staged.read()


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in a drop folder, flagging empty files and duplicates by content hash."""
    files = materialize(list_files(spark, create_scratch_drop_folder(spark, data_dir)))
    originals = files.groupBy("digest").agg(
        F.expr("min(struct(modified_at, file_name)).file_name AS first_copy")
    )
    return join_summary(files, originals, ["digest"]).selectExpr(
        "file_name",
        "size_bytes",
        "modified_at",
        "first_copy",
        "CASE WHEN size_bytes = 0 THEN 'empty' WHEN file_name = first_copy THEN 'new' ELSE 'resent' END AS file_state",
    )
