"""Post-load repairs: reprocess quarantined batches and deduplicate catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import Feed, arrival_order_columns
from feedhouse.functions.dates import time_literal
from feedhouse.functions.mending import mender
from feedhouse.operators.columns import transform_columns
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize, temporary_tables
from feedhouse.warehouse.catalog import (
    NAME_COLUMNS,
    get_catalog_entries,
    get_catalog_ids,
    get_make_ids,
)
from feedhouse.warehouse.loads import load_feed, log_batches
from feedhouse.warehouse.quarantine import filter_valid_batches
from feedhouse.warehouse.store import Run, Warehouse


def _deduplicate_quarantine(df: DataFrame) -> DataFrame:
    """Drop duplicates from replayed batches, handling a mix of staged rows and rows parsed from pages."""
    if {"row_id", "page_id"} <= set(df.columns):
        df = (
            df.withColumn("page_id", F.coalesce("page_id", "row_id"))
            .fillna(0, ["position"])
            .drop("row_id")
        )
    return df.dropDuplicates([*arrival_order_columns(df), "batch_id"])


def release_batches(warehouse: Warehouse, feed: Feed, run: Run) -> DataFrame:
    """Load quarantined batches whose invalid values can all be repaired, and return their batch log.

    Repaired rows are persisted first, and only those are removed from quarantine after loading, so retrying
    the same call resumes a failed job. Other batches remain in quarantine unchanged.
    """
    quarantine_table = warehouse.quarantine(feed)
    types = feed.landing_types
    quarantined_df = quarantine_table.read()
    run = Run(run.time, f"{run.name}.release")

    def repair_batches() -> DataFrame:
        repair_fns = {name: mender(dtype) for name, dtype in types.items()}
        return filter_valid_batches(
            materialize(
                transform_columns(_deduplicate_quarantine(quarantined_df), repair_fns)
            ),
            types,
        )

    with temporary_tables(warehouse.spark):
        released_df = warehouse.released(feed).append_once(
            run.label(feed), repair_batches
        )
    log_df = log_batches(
        warehouse, feed, released_df, load_feed(warehouse, feed, released_df, run), run
    )
    quarantine_table.replace(quarantined_df.join(log_df, "batch_id", "left_anti"))
    return log_df


def _get_canonical_ids(makes_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Map each catalog ``model_id`` to the lowest model ID and lowest make ID with matching names."""
    entries_df = get_catalog_entries(makes_df, models_df).selectExpr(
        "id_car_model AS model_id", *NAME_COLUMNS
    )
    model_ids_df = join_summary(
        entries_df,
        get_catalog_ids(makes_df, models_df).drop("id_car_make"),
        NAME_COLUMNS,
    )
    canonical_ids_df = join_summary(model_ids_df, get_make_ids(makes_df), ["make"])
    return canonical_ids_df.selectExpr(
        "model_id", "id_car_model AS lasting_model", "id_car_make AS lasting_make"
    )


def deduplicate_catalog(warehouse: Warehouse, run: Run) -> DataFrame:
    """Deduplicate makes and models by normalized name, and remap vehicles to the canonical IDs.

    Vehicles are updated first and makes last to preserve referential integrity if the job is interrupted. Returns
    the vehicles whose IDs changed, with ``old_make_id`` and ``old_model_id``. Orphaned records are left unchanged.
    """
    makes_df, models_df, vehicles_df = (
        warehouse[name].read() for name in ("car_make", "car_model", "vehicles")
    )
    canonical_ids_df = materialize(_get_canonical_ids(makes_df, models_df))
    run_time = time_literal(run.time)

    remapped_df = vehicles_df.join(canonical_ids_df, "model_id", "left").withColumns(
        {
            "old_make_id": F.col("make_id"),
            "old_model_id": F.col("model_id"),
            "make_id": F.coalesce("lasting_make", "make_id"),
            "model_id": F.coalesce("lasting_model", "model_id"),
        }
    )
    changed_df = remapped_df.filter(
        "make_id != old_make_id OR model_id != old_model_id"
    ).withColumn("date_updated", run_time)
    changed_df = warehouse["vehicles"].upsert(
        changed_df.select(*vehicles_df.columns, "old_make_id", "old_model_id")
    )

    deduplicated_models_df = (
        models_df.join(
            canonical_ids_df.withColumnRenamed("model_id", "id_car_model"),
            "id_car_model",
            "left",
        )
        .filter("lasting_model IS NULL OR lasting_model = id_car_model")
        .withColumn(
            "date_updated",
            F.when(F.expr("lasting_make != id_car_make"), run_time).otherwise(
                F.col("date_updated")
            ),
        )
        .withColumn("id_car_make", F.coalesce("lasting_make", "id_car_make"))
    )
    warehouse["car_model"].replace(deduplicated_models_df.select(*models_df.columns))
    warehouse["car_make"].replace(
        makes_df.join(get_make_ids(makes_df), "id_car_make", "left_semi")
    )
    return changed_df.select(
        "vin", "old_make_id", "old_model_id", "make_id", "model_id"
    )
