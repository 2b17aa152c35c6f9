"""Test that results stay correct when tasks fail partway and are retried, as happens when an executor is lost."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedhouse.feeds import VIN_STATS
from feedhouse.operators.ordered import number_rows
from feedhouse.plans.loads_sql import LOAD_VIN_STATS_VIEWS
from feedhouse.plans.streams_sql import STREAM_VIN_STATS_HISTORY
from feedhouse.sources.tables import read_staged
from feedhouse.warehouse.history import to_feed_rows, merge_history
from feedhouse.warehouse.landing import to_landing
from feedhouse.warehouse.loads import load_feed
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def shaky_stats(spark, odd_dir) -> DataFrame:
    """Return staged VIN stats whose read tasks each fail on the first attempt, after emitting their rows."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    staged_df = read_staged(spark, odd_dir, VIN_STATS)
    return staged_df.repartition(3, "row_id").mapInArrow(
        fail_on_first_attempt, staged_df.schema
    )


def test_load_inserts_each_view_once_with_unique_id_on_retry(
    odd_dir, warehouse, run, shaky_stats
):
    inserted_df = load_feed(
        warehouse, VIN_STATS, to_landing(shaky_stats, VIN_STATS, run), run
    )["vehicle_views"]
    columns, expected = run_sql(odd_dir, LOAD_VIN_STATS_VIEWS)
    assert_same_rows(inserted_df.select(*columns).collect(), expected)
    ids = warehouse["vehicle_views"].read().select("id").collect()
    assert len(set(ids)) == len(ids)


def test_merge_history_keeps_one_row_per_key_on_retry(
    odd_dir, warehouse, run, shaky_stats
):
    history_df = to_feed_rows(
        merge_history(warehouse, VIN_STATS, shaky_stats, run), VIN_STATS
    )
    columns, expected = run_sql(odd_dir, STREAM_VIN_STATS_HISTORY)
    assert_same_rows(history_df.select(*columns).collect(), expected)


def test_row_numbers_stay_consecutive_on_retry(odd_rows, shaky_stats):
    numbers = (
        number_rows(shaky_stats.select("row_id"), "number").select("number").collect()
    )
    assert sorted(number for (number,) in numbers) == list(
        range(1, len(odd_rows["staged_vin_stats"]) + 1)
    )
