"""Jobs that apply or suggest fixes for issues found by the data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.feeds import LISTINGS, Feed
from feedhouse.functions.vin import VIN_LENGTH, vin_defect
from feedhouse.operators.spelling import join_one_edit_apart
from feedhouse.plans.context import (
    RUN_TIME,
    create_scratch_warehouse,
    read_feed_vins,
    read_landing,
)
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.deduplication import remove_repeats
from feedhouse.warehouse.loads import load_feed
from feedhouse.warehouse.repairs import deduplicate_catalog, release_batches
from feedhouse.warehouse.store import Run


def release_held_batches(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = LISTINGS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Quarantine a feed's invalid batches, load those that can be repaired unambiguously, and log each batch."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    quarantine_run = Run(run_time)
    load_feed(
        warehouse,
        feed,
        read_landing(spark, data_dir, feed, quarantine_run),
        quarantine_run,
        tables=[],
    )
    return release_batches(warehouse, feed, Run(run_time))


def merge_catalog_duplicates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge duplicate makes and models, and return the vehicles whose make or model id was remapped."""
    return deduplicate_catalog(create_scratch_warehouse(spark, data_dir), Run(run_time))


def deduplicate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize VINs, remove duplicate rows, and return a summary for each affected VIN."""
    return remove_repeats(create_scratch_warehouse(spark, data_dir))


def vin_repair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for invalid VINs from valid VINs in the feeds at edit distance 1.

    If there are multiple ``candidates``, the most frequent is chosen, with ties broken by the smallest VIN.
    """
    near_full_length = F.length("vin").between(VIN_LENGTH - 1, VIN_LENGTH + 1)
    vin_counts = (
        read_feed_vins(spark, data_dir).filter(near_full_length).groupBy("vin").count()
    )
    vins = materialize(
        vin_counts.select("vin", vin_defect(F.col("vin")).alias("defect"), "count")
    )
    invalid_vins = vins.filter("defect IS NOT NULL").withColumnRenamed(
        "count", "row_count"
    )
    valid_vins = vins.filter("defect IS NULL").selectExpr(
        "vin AS suggested_vin", "count AS suggested_rows"
    )
    return (
        join_one_edit_apart(invalid_vins, "vin", valid_vins, "suggested_vin")
        .groupBy("vin", "defect", "row_count")
        .agg(
            F.expr(
                "min(struct(-suggested_rows, suggested_vin)).suggested_vin AS suggested_vin"
            ),
            F.max("suggested_rows").alias("suggested_rows"),
            F.count("*").alias("candidates"),
        )
    )
