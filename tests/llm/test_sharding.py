import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedhouse.llm.jobs import shard_documents
from feedhouse.llm.sharding import (
    assign_shards,
    read_shards,
    rendezvous_shard,
    write_shards,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

NUM_KEYS = 40_000


def count_shard_moves(
    spark, old_weights: list[float], new_weights: list[float]
) -> Counter:
    shard_cols = [
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    pair_counts = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
        .collect()
    )
    return Counter({(old, new): count for old, new, count in pair_counts})


def slots_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.doc_id)
    return shards


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 2, 0, 4.5, 0.5]
    counts = count_shard_moves(spark, weights, weights)
    assert [counts[n, n] / NUM_KEYS for n in range(5)] == pytest.approx(
        [weight / 8 for weight in weights], abs=0.01
    )
    assert counts[2, 2] == 0


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [
        ([1] * 10, 9, 1 / 10),
        ([1] * 8 + [3], 8, 3 / 11 - 1 / 9),
        ([0] + [1] * 8, 0, 1 / 9),
    ],
)
def test_resharding_minimizes_key_movement(spark, after, changed, share):
    move_counts = {
        pair: count
        for pair, count in count_shard_moves(spark, [1] * 9, after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in move_counts)
    assert sum(move_counts.values()) / NUM_KEYS == pytest.approx(share, abs=0.01)


def test_shard_assignment_ignores_key_type_and_avoids_shuffle(spark):
    sharded_dfs = [
        assign_shards(spark.range(50).selectExpr(f"{dtype}(id) AS n"), "n", [1] * 7)
        for dtype in ("int", "string")
    ]
    assert (
        sharded_dfs[0].select("shard").collect()
        == sharded_dfs[1].select("shard").collect()
    )
    assert "Exchange" not in get_executed_plan(sharded_dfs[0])


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)


def test_write_shards_preserves_edge_case_rows_and_sorts_by_key(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (3, "again"),
        (3, "again"),
        (-1, prose(1, 60_000)),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "file"
    ).withColumn("m", F.expr("map(1, 2)"))
    written_df = write_shards(df, str(tmp_path / "all"), "doc_id", [1, 1, 1])
    expected_df = df.drop("shard", "slot")
    assert_same_rows(written_df.drop("shard", "slot").collect(), expected_df.collect())
    for keys in slots_by_shard(written_df.collect()).values():
        assert keys == sorted(keys, key=lambda key: (key is not None, key))
    assert_same_rows(
        read_shards(spark, str(tmp_path / "all")).collect(), written_df.collect()
    )
    assert (
        write_shards(df.limit(0), str(tmp_path / "none"), "doc_id", [1]).collect() == []
    )


def test_hot_key_duplicates_are_split_across_files(spread_out, tmp_path):
    skewed_df = spread_out.range(6000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 7, id) AS doc_id"
    )
    written_df = write_shards(skewed_df, str(tmp_path / "hot"), "doc_id", [1, 1])
    assert sum(map(len, slots_by_shard(written_df.collect()).values())) == 6000
    assert (
        max(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("hot/*/*.parquet")
        )
        < 1500
    )


def test_shard_manifest_matches_source_documents(spark, small_dir):
    manifest = shard_documents(spark, small_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert set(slots_by_shard(manifest)) == set(range(24))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {24}
