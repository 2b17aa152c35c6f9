"""Daily view counts per VIN and site: ``vdp`` for detail pages, ``srp`` for search results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import VIN_STATS, Feed, arrival_order_columns
from feedhouse.functions.casts import to_day, to_int, to_time
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import (
    filter_first_inserts,
    join_summary,
    filter_new_records,
    prune_by_dates,
)
from feedhouse.operators.ordered import next_available_id, with_unique_ids
from feedhouse.session import run_concurrently
from feedhouse.storage.scratch import materialize
from feedhouse.storage.table import Table

VIEW_KEY = ["vin", "date_occurred"]


def with_view_day(df: DataFrame) -> DataFrame:
    """Add ``view_day`` for data skipping: Spark can skip Parquet files by date, but not by ``timestamp_ntz``."""
    return df.withColumn("view_day", F.expr("date(date_occurred)"))


def _next_id(table: Table) -> int:
    """Return the next available ID. The latest write usually has the maximum, so other files can be skipped."""
    return next_available_id(
        table.read().select("id"),
        at_least=next_available_id(table.latest().select("id")),
    )


def extract_views(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert landing rows to typed view rows. VIN statistics are truncated to the day; listings keep their time."""
    occurred_at = (
        to_day("date_occurred").cast("timestamp_ntz")
        if feed is VIN_STATS
        else to_time("date_occurred")
    )
    return landing_df.select(
        *arrival_order_columns(landing_df),
        "batch_id",
        to_int("vdp").alias("vdp"),
        to_int("srp").alias("srp"),
        "source",
        "vin",
        occurred_at.alias("date_occurred"),
        F.col("date_entered").cast("timestamp_ntz").alias("date_created"),
    )


def get_reported_days(incoming_df: DataFrame) -> DataFrame:
    """Return the distinct ``date_occurred`` dates, which are sufficient input for :func:`get_candidate_views`."""
    return incoming_df.selectExpr("date(date_occurred) AS date_occurred").distinct()


def get_candidate_views(table: Table, incoming_df: DataFrame, feed: Feed) -> DataFrame:
    """Return existing views that could conflict with incoming rows: those with the same source and dates."""
    same_source_df = table.read(lineage={"view_day": "date"}).filter(
        F.col("source") == feed.name
    )
    return prune_by_dates(
        same_source_df,
        with_view_day(incoming_df).select("view_day"),
        "view_day",
        "date_occurred",
    )


def get_new_views(
    incoming_df: DataFrame, feed: Feed, table: Table, days_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows from :func:`extract_views` to insert, with new IDs.

    ``days_df`` is an optional precomputed result of :func:`get_reported_days`.

    Existing keys take precedence, followed by the earliest batch. Duplicates within that batch are all loaded,
    as are rows with a null VIN or timestamp. Updates to existing keys are ignored.
    """
    dates_df = incoming_df if days_df is None else days_df
    existing_df, first_id = run_concurrently(
        table.spark,
        lambda: get_candidate_views(table, dates_df, feed),
        lambda: _next_id(table),
    )
    return with_unique_ids(
        with_view_day(
            filter_first_inserts(incoming_df, VIEW_KEY, "batch_id", existing_df)
        ),
        "id",
        first_id,
    )


def compute_view_changes(incoming_df: DataFrame, feed: Feed, table: Table) -> DataFrame:
    """Compute the changes needed to sync the table with the latest incoming record for each non-null key.

    Returns one row per key to ``insert`` and per existing row to ``update``. Updates keep their ``id`` and
    ``date_created`` and include ``old_vdp`` and ``old_srp``. Incoming nulls do not overwrite existing counts.
    """
    latest_df = materialize(
        incoming_df.dropna(subset=VIEW_KEY)
        .groupBy("source", *VIEW_KEY)
        .agg(
            *[
                F.max_by(name, "row_id").alias(name)
                for name in ("row_id", "vdp", "srp", "date_created")
            ]
        )
    )
    existing_df = get_candidate_views(table, latest_df, feed).selectExpr(
        "id", *VIEW_KEY, "date_created", "vdp AS old_vdp", "srp AS old_srp"
    )
    updates_df = (
        join_summary(existing_df, latest_df.drop("date_created"), VIEW_KEY)
        .withColumns(
            {"vdp": F.coalesce("vdp", "old_vdp"), "srp": F.coalesce("srp", "old_srp")}
        )
        .filter("NOT (vdp <=> old_vdp AND srp <=> old_srp)")
    )
    changes_by_kind = {
        "update": updates_df,
        "insert": filter_new_records(latest_df, existing_df, VIEW_KEY),
    }
    return stack(
        df.withColumn("change_kind", F.lit(kind))
        for kind, df in changes_by_kind.items()
    )


def upsert_views(table: Table, landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Atomically upsert only the changed rows from :func:`compute_view_changes`, and return them."""
    changes_df = materialize(
        compute_view_changes(extract_views(landing_df, feed), feed, table)
    )
    if not changes_df.isEmpty():
        upserts_df = with_unique_ids(changes_df, "new_id", _next_id(table)).withColumn(
            "id", F.coalesce("id", "new_id")
        )
        table.upsert(with_view_day(upserts_df.select(*table.schema)))
    return changes_df
