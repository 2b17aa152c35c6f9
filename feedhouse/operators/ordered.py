"""Row numbering, running totals, medians and sessionization, without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.session import shuffle_partitions
from feedhouse.storage.scratch import materialize

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def next_available_id(*id_dfs: DataFrame, at_least: int = 1) -> int:
    """Return an ID above all those in the single-column ``id_dfs``, skipping files with only IDs below ``at_least``."""
    used_ids = stack(df.toDF("number") for df in id_dfs).filter(f"number >= {at_least}")
    return used_ids.selectExpr(f"coalesce(max(number) + 1, {at_least})").first()[0]


def with_unique_ids(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Add unique, non-consecutive IDs from ``start``. Use only for rows that are written immediately.

    This needs no extra pass. Rows are coalesced to at most the shuffle partition count and IDs are interleaved across
    partitions, so they are dense when these are balanced; ``monotonically_increasing_id`` reserves 2^33 for each.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    row_index = f"monotonically_increasing_id() % {1 << _INDEX_BITS}"
    return df.coalesce(num_partitions).withColumn(
        id_col,
        F.expr(f"{start}L + {row_index} * {num_partitions} + spark_partition_id()"),
    )


def number_rows(
    df: DataFrame, id_col: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, ordered by ``order_by`` if given.

    Rows are numbered within each partition and materialized before the partition offsets are computed,
    so a task retry cannot change a number that is already in use.
    """
    indexed_df = materialize(
        (df.orderBy(*order_by) if order_by else df).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(id_col, _INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        id_col, partition_offset + F.col(id_col) % (1 << _INDEX_BITS)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute running aggregates per key. Rows must be unique on ``keys`` and ``order_by``.

    Each column ``x`` in ``sums`` yields ``x_before``, its sum over the key's preceding rows, and ``x_total``,
    its sum over all the key's rows. Each column in ``maxima`` yields ``x_before``, its maximum preceding value.

    Rows are range-partitioned into evenly sized slices, so a skewed key spans many tasks. Each slice is
    seeded with one extra row per key that holds the aggregates of the preceding slices.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    key_window = Window.partitionBy(*keys)
    preceding_slices = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_stats = partitioned_df.groupBy(*keys, "_slice").agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )
    seed_rows = slice_stats.select(
        *keys,
        "_slice",
        F.lit(False).alias("_real"),
        *[
            func(name).over(preceding_slices).alias(name)
            for name, func in agg_funcs.items()
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_total") for name in sums],
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_real", order_by)
    preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        f"{name}_before": F.max(name).over(preceding_rows) for name in maxima
    }
    for name in sums:
        running_aggs[f"{name}_before"] = F.coalesce(
            F.sum(name).over(preceding_rows), F.lit(0)
        )
        running_aggs[f"{name}_total"] = F.max(f"{name}_total").over(preceding_rows)
    seeded_df = stack([partitioned_df.withColumn("_real", F.lit(True)), seed_rows])
    return seeded_df.withColumns(running_aggs).filter("_real").drop("_real", "_slice")


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per key from one row per key and non-null ``value_col``, with its frequency in ``count``.

    For an even number of values, the result is the mean of the middle two.
    """
    cumulative_counts = running_totals(value_counts, keys, value_col, sums=["count"])
    middle_rows = cumulative_counts.filter(
        "2 * count_before <= count_total AND 2 * (count_before + count) >= count_total"
    )
    return middle_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias(output_col)
    )


def sessionize_days(
    df: DataFrame, keys: Sequence[str], date_col: str, longest_step: int
) -> DataFrame:
    """Group each key's dates into sessions, adding the session's ``first_day``, ``last_day`` and ``days_seen``.

    A date more than ``longest_step`` days after the key's previous one starts a new session. Rows must be
    unique on key and date, which bounds each key's window by the number of calendar days.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    is_same_session = (
        F.datediff(date_col, F.lag(date_col).over(date_window)) <= longest_step
    )
    session_window = Window.partitionBy(*keys, "first_day")
    return (
        df.withColumn(
            "first_day", F.when(is_same_session, None).otherwise(F.col(date_col))
        )
        .withColumn("first_day", F.max("first_day").over(date_window))
        .withColumns(
            {
                "last_day": F.max(date_col).over(session_window),
                "days_seen": F.count("*").over(session_window),
            }
        )
    )


def with_day_sessions(
    df: DataFrame, keys: Sequence[str], date_col: str, longest_step: int
) -> DataFrame:
    """Apply :func:`sessionize_days` to input that may have multiple rows per key and date."""
    sessions = sessionize_days(
        df.select(*keys, date_col).distinct(), keys, date_col, longest_step
    )
    return join_summary(df, sessions, [*keys, date_col])
