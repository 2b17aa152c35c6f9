"""Jobs that build, audit and compact the feed history tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.feeds import AUCTIONS, FEEDS, LISTINGS, VIN_STATS, Feed
from feedhouse.functions.text import quoted
from feedhouse.operators.columns import align_columns, stack
from feedhouse.operators.fields import collect_field_names
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import running_totals
from feedhouse.plans.context import (
    split_by_period,
    create_scratch_drop_folder,
    create_scratch_warehouse,
    split_by_week,
)
from feedhouse.schemas import string_columns
from feedhouse.sources.delimited import FILE_NAME, RECORD_NO
from feedhouse.sources.drop_folder import find_files
from feedhouse.sources.stock_lists import convert_files
from feedhouse.sources.tables import read_staged, read_table
from feedhouse.storage.layout import prepare_partitioned_write
from feedhouse.storage.scratch import new_scratch_path
from feedhouse.storage.table import Table
from feedhouse.warehouse.history import (
    to_feed_rows,
    compact,
    field_column,
    file_columns,
    merge_history,
    merge_stock_lists,
)
from feedhouse.warehouse.store import Run, Warehouse

SECOND_MERGE_FROM = date(2024, 1, 15)


def _merge_in_two_batches(
    warehouse: Warehouse, feed: Feed, staged: DataFrame, split_date: date
) -> DataFrame:
    """Merge the rows staged before ``split_date``, then the rest, and return the resulting history."""
    for batch in split_by_period(staged, F.col("staged_at") >= F.lit(split_date)):
        merge_history(warehouse, feed, batch, Run(), read_back=False)
    return warehouse.history(feed).read()


def _build_merged_history(
    spark: SparkSession, data_dir: str, feed: Feed, split_date: date
) -> DataFrame:
    history = _merge_in_two_batches(
        create_scratch_warehouse(spark, data_dir),
        feed,
        read_staged(spark, data_dir, feed),
        split_date,
    )
    return to_feed_rows(history, feed).drop("batch_id", "staged_at")


def merge_vin_stats_history(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_MERGE_FROM
) -> DataFrame:
    """Merge VIN statistics into each dealer's history, keeping the first row per date and VIN."""
    return _build_merged_history(spark, data_dir, VIN_STATS, split_date)


def merge_listing_history(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_MERGE_FROM
) -> DataFrame:
    """Merge listing rows into each dealer's history, dropping only exact duplicates."""
    return _build_merged_history(spark, data_dir, LISTINGS, split_date)


def merge_auction_history(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_MERGE_FROM
) -> DataFrame:
    """Merge auction reports into a single history, keeping the entire first row per five-column key."""
    return _build_merged_history(spark, data_dir, AUCTIONS, split_date)


def widen_history_columns(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_MERGE_FROM
) -> DataFrame:
    """Add new vendor fields to each dealer's VIN statistics history schema and report their non-null counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    history = _merge_in_two_batches(
        warehouse, VIN_STATS, read_staged(spark, data_dir, VIN_STATS), split_date
    )
    added_columns = warehouse.history_columns(VIN_STATS).read()
    field_names = collect_field_names(added_columns, F.array("column_name"))
    non_null_counts = F.create_map(
        *[
            col
            for name in field_names
            for col in (F.lit(name), F.count(quoted(field_column(name))))
        ]
    )
    dealer_counts = history.groupBy("dealer_id").agg(
        F.count("*").alias("history_rows"),
        non_null_counts.cast("map<string,bigint>").alias("filled"),
    )
    return join_summary(added_columns, dealer_counts, ["dealer_id"]).selectExpr(
        "dealer_id", "column_name", "history_rows", "filled[column_name] AS filled_rows"
    )


def merge_dropped_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stock lists with differing schemas and duplicate columns into one deduplicated history."""
    table = Table(spark, new_scratch_path(spark, "stock-history"))
    merge_stock_lists(
        table,
        convert_files(find_files(spark, create_scratch_drop_folder(spark, data_dir))),
    )
    history = table.read()
    output_columns = string_columns("vin", "make", "model", "price")
    values = F.array(*map(quoted, file_columns(history)))
    return align_columns(history, dict(history.dtypes) | output_columns).select(
        F.col(quoted(FILE_NAME)).alias("file_name"),
        F.col(quoted(RECORD_NO)).cast("int").alias("record_no"),
        *output_columns,
        F.array_size(F.array_compact(values)).alias("filled_columns"),
    )


def _count_new_keys_per_batch(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count input rows, new keys and new keys with a non-null VIN per dealer and batch."""
    rows = staged if feed.per_dealer else staged.withColumn("dealer_id", F.lit(""))
    first_batch_per_key = rows.groupBy(
        *dict.fromkeys(("dealer_id", *feed.history_key))
    ).agg(F.min("batch_id").alias("batch_id"))
    flagged_rows = stack(
        [
            rows.selectExpr("dealer_id", "batch_id", "false AS is_key"),
            first_batch_per_key.selectExpr(
                "dealer_id", "batch_id", "true AS is_key", "vin IS NOT NULL AS has_vin"
            ),
        ]
    )
    return flagged_rows.groupBy(
        F.lit(feed.name).alias("feed"), "dealer_id", "batch_id"
    ).agg(
        F.expr("count_if(NOT is_key) AS rows_in"),
        F.expr("count_if(is_key) AS rows_added"),
        F.expr("count_if(has_vin) AS vins"),
    )


def history_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows with a non-null VIN before and after each staged batch is merged.

    Each key is inserted by the first batch that contains it, so no merge has to be replayed.
    """
    batch_counts = stack(
        _count_new_keys_per_batch(read_staged(spark, data_dir, feed), feed)
        for feed in FEEDS.values()
    )
    return running_totals(
        batch_counts, ["feed", "dealer_id"], "batch_id", sums=["vins"]
    ).selectExpr(
        "feed",
        "dealer_id",
        "batch_id",
        "rows_in",
        "rows_added",
        "vins_before",
        "vins_before + vins AS vins_after",
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append listings to the history in weekly batches, compact it and report row and file counts per dealer."""
    history = create_scratch_warehouse(spark, data_dir).history(LISTINGS)
    for batch in split_by_week(read_table(spark, data_dir, "staged_listings")):
        history.append(prepare_partitioned_write(batch), read_back=False)
    stats_before = compact(history).selectExpr("dealer_id", "files AS files_before")
    compacted = history.read().withColumn("file_path", F.input_file_name())
    file_stats = compacted.groupBy("dealer_id", "batch_id", "file_path").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(vin != '') AS vin_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    stats_after = file_stats.groupBy("dealer_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("vin_count").alias("vin_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        F.count_distinct("file_path").alias("files_after"),
    )
    return join_summary(stats_after, stats_before, ["dealer_id"]).select(
        *stats_after.columns[:-1], "files_before", "files_after"
    )
