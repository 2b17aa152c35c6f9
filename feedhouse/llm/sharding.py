"""Assign records to shards with weighted rendezvous hashing and store the shards as Parquet files.

See Thaler and Ravishankar, "Using Name-Based Mappings to Increase Hit Rates" (1998), and Schindelhauer and
Schomaker, "Weighted Distributed Hash Tables" (2005).
"""

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedhouse.llm.frames import column
from feedhouse.storage.scratch import materialize

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard ID for a key. Shard ``i`` receives a share proportional to ``weights[i]``.

    For a given seed, each score depends only on the key, shard ID and shard weight. Adding a shard therefore moves
    records only to that shard, and setting a weight to 0 moves only that shard's records. Keys are hashed as
    strings, so widening the column type preserves assignments. Null is a regular key; ties go to the lowest shard ID.
    """
    if not any(weights) or not all(
        isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError("weights must be finite, not negative and not all zero")

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        uniform = (bits + 0.5) / float(1 << _FRACTION_BITS)
        return F.struct((weight / F.log(uniform)).alias("rank"), shard.alias("shard"))

    return F.array_min(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add a ``shard`` column using :func:`rendezvous_shard`. Does not shuffle."""
    return df.withColumn("shard", rendezvous_shard(column(key), weights, seed))


def write_shards(
    df: DataFrame, path: str, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Write ``df`` to the new directory ``path``, partitioned by ``shard``, and reload it with :func:`read_shards`.

    Each shard is sorted by key (nulls first), then by content hash. Rows are range-partitioned into files, so
    neither a shard nor the duplicates of one row have to fit in a single task. Input columns named ``shard`` and
    ``slot`` are replaced. Empty shards have no partition directory.
    """
    hashable_cols = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sharded = assign_shards(df, key, weights, seed).drop("slot")
    packed = df.select(
        rendezvous_shard(column(key), weights, seed).alias("shard"),
        column(key).alias("key"),
        F.xxhash64(*hashable_cols).alias("content"),
        F.spark_partition_id().alias("origin"),
        F.struct(*map(column, sharded.drop("shard").columns)).alias("row"),
    )
    sorted_df = packed.orderBy("shard", "key", "content", "origin").select(
        "row.*", "shard"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
    return read_shards(df.sparkSession, path, sharded.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`write_shards` output with ``shard`` and ``slot``, the zero-based row position within the shard.

    Slots are derived from per-file row counts. The file count is at most the number of write tasks plus shards,
    which bounds the broadcast size. ``schema`` is required only for an empty dataset.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    metadata = df.metadataColumn("_metadata")
    packed = df.select(
        "shard",
        metadata["file_name"].alias("file"),
        metadata["row_index"].alias("line"),
        F.struct("*").alias("row"),
    )
    task_id = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    file_window = Window.partitionBy("shard").orderBy(task_id, F.length("file"), "file")
    first_slot = F.sum("count").over(file_window) - F.col("count")
    file_offsets = materialize(
        packed.groupBy("shard", "file").count().withColumn("first_slot", first_slot)
    )
    return packed.join(F.broadcast(file_offsets), ["shard", "file"]).selectExpr(
        "row.*", "first_slot + line AS slot"
    )
