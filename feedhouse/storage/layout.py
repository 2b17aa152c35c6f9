"""Partitioning by dealer: one directory per dealer, with large dealers salted to avoid straggler tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shuffle_partitions

DEALER_FOLDER = "@dealer"
TASK = "@task"

# Partition for rows that have no dealer or are written without being partitioned by dealer.
SHARED_FOLDER = "shared"

# A dealer with at most this many rows is never split across files.
MIN_ROWS_PER_BUCKET = 100_000


def dealer_folder_value() -> Column:
    """Return the ``DEALER_FOLDER`` partition value for a row's ``dealer_id``."""
    return F.when(F.col("dealer_id") != "", F.col("dealer_id")).otherwise(SHARED_FOLDER)


def compute_salt_buckets(
    counts_df: DataFrame, smallest_share: int = MIN_ROWS_PER_BUCKET
) -> DataFrame:
    """Return the dealers whose row ``count`` requires salting, with the number of salt buckets in ``lanes``.

    Buckets are sized at half an average partition, so the result has fewer than two rows per shuffle partition.
    """
    target_bucket_size = counts_df.agg(F.sum("count")).scalar() / (
        2 * shuffle_partitions(counts_df.sparkSession)
    )
    num_buckets = F.ceil(
        F.col("count") / F.greatest(target_bucket_size, F.lit(smallest_share))
    )
    return counts_df.withColumn("lanes", num_buckets).filter("lanes > 1")


def repartition_by_dealer(
    df: DataFrame, salt_buckets_df: DataFrame | None, salt_columns: Sequence[str]
) -> DataFrame:
    """Shuffle each dealer's rows to one ``TASK`` partition, or one per salt bucket, and add ``DEALER_FOLDER``.

    ``salt_buckets_df`` is the result of :func:`compute_salt_buckets`, or None if that is empty. The salt is a hash
    of ``salt_columns``, so a dealer's rows with equal values are co-located and a retried task gets the same rows.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    dealer_hash = F.hash("dealer_id").cast("long")
    salt = F.lit(0)
    if salt_buckets_df is not None:
        skewed_dealers_df = F.broadcast(
            salt_buckets_df.selectExpr("dealer_id AS _dealer", "lanes AS _lanes")
        )
        df = df.join(skewed_dealers_df, F.expr("dealer_id <=> _dealer"), "left")
        salt = F.pmod(F.xxhash64(*salt_columns), F.coalesce("_lanes", F.lit(1)))
    salted_df = df.withColumns(
        {
            TASK: F.pmod(dealer_hash + salt, num_partitions).cast("int"),
            DEALER_FOLDER: dealer_folder_value(),
        }
    )
    return salted_df.drop("_dealer", "_lanes").repartitionById(num_partitions, TASK)


def prepare_partitioned_write(
    df: DataFrame, salt_buckets_df: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort feed rows for a write partitioned by ``DEALER_FOLDER``.

    Each dealer gets one file, or one per salt bucket. ``salt_buckets_df`` is the result of
    :func:`compute_salt_buckets` and is computed from ``df`` by default.
    """
    if salt_buckets_df is None:
        salt_buckets_df = compute_salt_buckets(df.groupBy("dealer_id").count())
    packed_df = df.drop(DEALER_FOLDER).select("dealer_id", F.struct("*").alias("row"))
    sorted_df = repartition_by_dealer(
        packed_df, salt_buckets_df, ["row"]
    ).sortWithinPartitions(DEALER_FOLDER)
    return sorted_df.select("row.*", DEALER_FOLDER)
