"""Normalize VINs and remove the duplicate rows left by insert-only loads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.vin import proper_vin
from feedhouse.operators.collapse import (
    aggregate_by_key,
    first_non_null_aggs,
    keep_first,
    total,
)
from feedhouse.operators.columns import stack
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize
from feedhouse.warehouse.auctions import listing_key
from feedhouse.warehouse.compaction import rewrite_table
from feedhouse.warehouse.store import Warehouse


def _deduplicate_vehicles(vehicles: DataFrame) -> DataFrame:
    """For each VIN, keep the row whose raw VIN sorts first and fill its nulls from the duplicates."""
    attribute_cols = [name for name in WAREHOUSE_TABLES["vehicles"] if name != "vin"]
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in attribute_cols)
    aggs = first_non_null_aggs([*attribute_cols, "own_gaps"], ["spelling"])
    merged = aggregate_by_key(
        vehicles.withColumn("own_gaps", F.expr(null_count_expr)), ["vin"], *aggs
    )
    return merged.withColumn(
        "columns_filled", F.expr(f"own_gaps - ({null_count_expr})")
    )


def _deduplicate_by_date(
    rows: DataFrame, date: str, key: Sequence[str], rank: str
) -> DataFrame:
    dated = rows.filter(f"{date} IS NOT NULL").withColumn("rank", F.expr(rank))
    return stack(
        [keep_first(dated, [*key, date], ["rank"]), rows.filter(f"{date} IS NULL")]
    )


def _deduplicate_listings(auctions: DataFrame) -> DataFrame:
    keyed = auctions.withColumn("identity", F.struct(*listing_key()))
    return keep_first(keyed, ["sale_date", "identity"], ["created_at"]).drop("identity")


# Table name -> (deduplication function, removed-row count column, metrics reported for the retained rows).
_DEDUP_RULES = {
    "vehicles": (_deduplicate_vehicles, "vehicles_removed", ["columns_filled"]),
    "vehicle_views": (
        partial(
            _deduplicate_by_date, date="date_occurred", key=["vin", "source"], rank="id"
        ),
        "views_removed",
        ["vdp"],
    ),
    "odometer": (
        partial(_deduplicate_by_date, date="date_taken", key=["vin"], rank="~reading"),
        "readings_removed",
        ["reading"],
    ),
    "auctions": (_deduplicate_listings, "auctions_removed", []),
}

_METRIC_AGGREGATIONS = {"columns_filled": F.sum, "vdp": F.sum, "reading": F.min}


def _deduplicate_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Deduplicate one table, rewriting it only if rows changed, and return its metrics per VIN."""
    deduplicate, removed_col, metric_cols = _DEDUP_RULES[name]
    existing = warehouse[name].read()
    normalized = existing.withColumns(
        {"spelling": F.col("vin"), "vin": proper_vin("vin")}
    ).filter("vin IS NOT NULL")
    deduplicated = materialize(deduplicate(normalized))
    partial_metrics = [
        normalized.selectExpr(
            "vin", "int(vin != spelling) AS rows_respelled", f"1 AS {removed_col}"
        ),
        deduplicated.selectExpr("vin", f"-1 AS {removed_col}", *metric_cols),
    ]
    count_aggs = [
        total(count_col).alias(count_col)
        for count_col in ("rows_respelled", removed_col)
    ]
    metrics = materialize(
        stack(partial_metrics)
        .groupBy("vin")
        .agg(*count_aggs, *[_METRIC_AGGREGATIONS[c](c).alias(c) for c in metric_cols])
    )
    if not metrics.filter(f"rows_respelled + {removed_col} > 0").isEmpty():
        invalid_vin_rows = existing.filter(proper_vin("vin").isNull())
        rewrite_table(
            warehouse,
            name,
            invalid_vin_rows.unionByName(deduplicated.select(*existing.columns)),
        )
    return metrics


def remove_repeats(warehouse: Warehouse) -> DataFrame:
    """Normalize valid VINs, deduplicate vehicles, views, readings and listings, and return metrics per changed VIN.

    Keeps the lowest view id, the highest reading and the earliest listing. Views and readings with a null date, and all
    rows without a valid VIN, are left unchanged. Each table is replaced atomically, and the operation is idempotent.
    """
    metrics = stack(
        run_concurrently(
            warehouse.spark,
            *[partial(_deduplicate_table, warehouse, name) for name in _DEDUP_RULES],
        )
    )
    count_cols = [
        "rows_respelled",
        *(removed_col for _, removed_col, _ in _DEDUP_RULES.values()),
    ]
    report = metrics.groupBy("vin").agg(
        *[total(count_col).alias(count_col) for count_col in count_cols],
        total("columns_filled").cast("int").alias("columns_filled"),
        total("vdp").alias("vdp"),
        F.min("reading").alias("lowest_reading"),
    )
    return report.filter(f"{' + '.join(count_cols)} > 0")
