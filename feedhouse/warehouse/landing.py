"""Landing table: a feed's staged rows as strings, with columns renamed for the warehouse loads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import Feed, arrival_order_columns
from feedhouse.operators.columns import select_and_rename, stringify
from feedhouse.sources.delimited import read_delimited
from feedhouse.storage.table import Table
from feedhouse.warehouse.store import Run

LINEAGE_COLUMNS = ("source", "date_entered")

_ORIGIN_TYPES = {
    "row_id": "bigint",
    "page_id": "bigint",
    "position": "int",
    "batch_id": "bigint",
}


def with_lineage(df: DataFrame, source: str, run: Run) -> DataFrame:
    """Add ``source`` and ``date_entered`` (the run timestamp) as string columns."""
    return df.withColumns(
        dict(
            zip(
                LINEAGE_COLUMNS,
                map(F.lit, (source, run.time.isoformat(" "))),
                strict=True,
            )
        )
    )


def conform_columns(
    df: DataFrame,
    columns: Sequence[str],
    column_mapping: Mapping[str, str],
    source: str | None,
    run: Run,
) -> DataFrame:
    """Add lineage if ``source`` is given, apply ``column_mapping``, and select ``columns`` with lowercase names.

    Mappings for absent columns are ignored, but a missing column listed in ``columns`` raises an error.
    """
    return select_and_rename(
        with_lineage(df, source, run) if source else df, columns, column_mapping
    )


def to_landing(staged_df: DataFrame, feed: Feed, run: Run) -> DataFrame:
    """Select the origin columns (arrival order and batch ID), followed by the feed's landing columns."""
    columns = [*arrival_order_columns(staged_df), "batch_id", *feed.landing_columns]
    return conform_columns(
        staged_df,
        columns,
        feed.landing_names,
        feed.name if feed.per_dealer else None,
        run,
    )


def cast_origin_columns(df: DataFrame) -> DataFrame:
    """Cast the arrival order and batch ID columns from strings back to their numeric types."""
    origin_columns = [*arrival_order_columns(df), "batch_id"]
    return df.withColumns(
        {
            name: F.expr(f"CAST({name} AS {_ORIGIN_TYPES[name]})")
            for name in origin_columns
        }
    )


def land_rows(
    landing_table: Table, staged_df: DataFrame, feed: Feed, run: Run
) -> DataFrame:
    """Overwrite the landing table with the staged rows and return its contents."""
    return cast_origin_columns(
        landing_table.replace(stringify(to_landing(staged_df, feed, run)))
    )


def land_files(
    landing_table: Table, paths: list[str], feed: Feed, run: Run
) -> DataFrame | None:
    """Run :func:`land_rows` on staged files with any column order. No-op if there are no files."""
    staged_df = read_delimited(
        landing_table.spark, paths, feed.delimiter, required=feed.staged_columns
    )
    return None if staged_df is None else land_rows(landing_table, staged_df, feed, run)
