"""Streaming aggregations that upsert every change into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.feeds import LISTING_DETAILS, LISTING_KEYS
from feedhouse.functions.dates import epoch_micros, from_epoch_micros
from feedhouse.operators.collapse import first_non_null_aggs, total
from feedhouse.operators.columns import blanks_to_null, stack
from feedhouse.storage.scratch import materialize
from feedhouse.streaming.inbox import each_increment
from feedhouse.streaming.keyed_table import KeyedTable

WINDOW_KEY = ["feed", "span_start"]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# SQL expressions for each response's contribution to the metrics of its windows.
_RESPONSE_METRICS = {
    "answers": "1",
    "ok_answers": "int(status = 200)",
    "not_found": "int(status = 404)",
    "unauthorized": "int(status = 401)",
    "no_answer": "int(status IS NULL)",
    "other_answers": "int(status NOT IN (200, 401, 404))",
    "body_bytes": "octet_length(body)",
}


def consolidate_stream(
    reports_df: DataFrame, listings_table: KeyedTable
) -> DataStreamWriter:
    """Maintain each auction listing's first non-null values by ``row_id``, regardless of arrival order.

    Reports can arrive arbitrarily late, so state is never evicted. Unbounded state would exhaust the heap, so the
    session is configured to keep it on disk in RocksDB unless a state store provider is already set.
    """
    if reports_df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        reports_df.sparkSession.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    consolidated_df = (
        blanks_to_null(reports_df)
        .groupBy(*LISTING_KEYS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count("*").alias("reports"),
            F.max("staged_at").alias("last_staged_at"),
            *first_non_null_aggs(LISTING_DETAILS, ["row_id"]),
        )
    )
    return each_increment(consolidated_df, listings_table.update).outputMode("update")


def monitor_responses(pages_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Count vendor responses by feed and status in one-hour windows that slide every 15 minutes.

    Each micro-batch's counts are added to the stored totals, so late responses are never dropped.
    """
    sums = [total(name).alias(name) for name in _RESPONSE_METRICS]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(batch_df.groupBy(*WINDOW_KEY).agg(*sums))
        table.update(
            stack([counts_df, *table.before(batch_id, counts_df)])
            .groupBy(*WINDOW_KEY)
            .agg(*sums),
            batch_id,
        )

    # Treat the naive timestamp as UTC and convert it back afterwards, so windows don't depend on the session time zone.
    window = F.window(
        F.timestamp_micros(epoch_micros("fetched_at")), "1 hour", "15 minutes"
    )
    metrics = [
        F.expr(sql_expr).alias(name) for name, sql_expr in _RESPONSE_METRICS.items()
    ]
    windowed_df = pages_df.select("feed", window.alias("span_start"), *metrics)
    return each_increment(
        windowed_df.withColumn(
            "span_start", from_epoch_micros(F.unix_micros("span_start.start"))
        ),
        merge_batch,
    )
