"""Current ad inventory, maintained by upserting each batch of listing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.facts import AD_KEYS, get_ad_records
from feedhouse.operators.collapse import aggregate_by_key
from feedhouse.storage.scratch import materialize, temporary_tables
from feedhouse.storage.table import Table

_STATE_COLUMNS = ("row_id", "vin", "price", "last_day", "deleted")

# Drop superseded rows after this many merges to keep read cost bounded.
_COMPACTION_INTERVAL = 32


def inventory_table(spark: SparkSession, path: str) -> Table:
    """Return the inventory table at ``path``, which holds one row per ad."""
    return Table(spark, path, key=AD_KEYS)


def _get_latest_ad_state(df: DataFrame) -> DataFrame:
    latest = F.min_by(
        F.struct(*_STATE_COLUMNS), F.struct(-F.unix_date("last_day"), "row_id")
    )
    merged = aggregate_by_key(
        df, AD_KEYS, F.min("first_day").alias("first_day"), latest.alias("state")
    )
    return merged.select(*AD_KEYS, "first_day", "state.*")


def merge_inventory(inventory: Table, listings: DataFrame) -> None:
    """Upsert each ad's row for its latest report day, breaking ties by earliest arrival.

    Deleted ads are kept as tombstones so that a late or replayed row cannot reactivate them. The result is
    therefore independent of how batches are split, ordered or replayed. Only changed ads are written.
    """
    ads = get_ad_records(listings).withColumns(
        {"first_day": F.col("report_day"), "last_day": F.col("report_day")}
    )
    with temporary_tables(inventory.spark):
        updates = _get_latest_ad_state(ads)
        if inventory.exists():
            incoming = materialize(updates)
            existing = inventory.read().join(incoming, list(AD_KEYS), "left_semi")
            updates = _get_latest_ad_state(incoming.unionByName(existing)).subtract(
                existing
            )
        inventory.upsert(updates)
    if len(inventory.folders()) > _COMPACTION_INTERVAL:
        inventory.replace(inventory.read())


def get_active_ads(inventory: Table) -> DataFrame:
    """Return the ads in the inventory table that are not marked as deleted."""
    return (
        inventory.read()
        .filter("NOT deleted")
        .select(*AD_KEYS, "row_id", "vin", "price", "first_day", "last_day")
    )
