"""Test that streams produce the same tables regardless of micro-batch boundaries, failures and retries."""

import pytest

from feedhouse.plans import streams_sql
from feedhouse.storage.table import Table
from feedhouse.streaming.keyed_table import KeyedTable
from tests.compare import assert_same_rows

STREAMS = [name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")]


def test_keyed_table_handles_compaction_and_replayed_batches(spark, tmp_path):
    table = KeyedTable(Table(spark, str(tmp_path)), ["key"], compact_every=2)
    updates = {0: [(None, 1), ("b", 1)], 1: [(None, 2)], 2: [("b", 3), ("c", 3)]}
    batches = {
        batch_id: spark.createDataFrame(rows, "key string, value int")
        for batch_id, rows in updates.items()
    }
    for batch_id in (0, 1, 2, 2):
        table.update(batches[batch_id], batch_id)
    assert_same_rows(table.read().collect(), [(None, 2), ("b", 3), ("c", 3)])
    assert [df.collect() for df in table.before(2, batches[2])] == [[("b", 1)]]
    assert table.versions.read().count() == 4
