"""Compact the small files that incremental writes accumulate in warehouse tables."""

from pyspark.sql import DataFrame

from feedhouse.feeds import FEEDS
from feedhouse.schemas import WAREHOUSE_TABLES
from feedhouse.warehouse.auctions import with_end_day
from feedhouse.warehouse.history import compact
from feedhouse.warehouse.store import Warehouse
from feedhouse.warehouse.views import with_view_day


def rewrite_table(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Overwrite a warehouse table. Dated rows are sorted by day so that later loads can skip other days' files."""
    if name == "vehicle_views":
        output_df = with_view_day(df).orderBy("view_day", "id")
    elif name == "auctions":
        output_df = with_end_day(df).orderBy("end_day", "vin", "auction_id")
    elif name == "odometer":
        output_df = df.orderBy("date_taken", "vin")
    else:
        output_df = df.hint("rebalance")
    warehouse[name].replace(output_df)


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact each history and warehouse table that spans multiple writes, and return the superseded folders."""
    histories = [warehouse.history(feed) for feed in FEEDS.values()]
    for history in (history for history in histories if len(history.folders()) > 1):
        if history.partition_by:
            compact(history)
        else:
            history.replace(history.read().hint("rebalance"))
    for name in (
        name for name in WAREHOUSE_TABLES if len(warehouse[name].folders()) > 1
    ):
        rewrite_table(warehouse, name, warehouse[name].read())
    tables = histories + [warehouse[name] for name in WAREHOUSE_TABLES]
    return [folder for table in tables for folder in table.superseded()]
