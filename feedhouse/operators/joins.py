"""Joins for insert-only loads and skewed keys."""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted
from feedhouse.operators.columns import stack
from feedhouse.storage.scratch import materialize

Key = Sequence[Column | str]

# Maximum number of date ranges in a filter. Beyond this, neighbouring ranges are merged, which drops no rows.
_DAY_RANGES = 64


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single summary row. The join is null-safe, consistent with ``groupBy``.

    In a plain join Spark reuses the partitioning from the summary's aggregation, which prevents adaptive
    query execution from splitting a skewed key across tasks. Joining on a struct of the keys forces a small
    extra shuffle of the summary, so skew handling still applies. The leading hash lets the sort compare
    numbers instead of structs.
    """
    keys_sql = ", ".join(map(quoted, keys))
    key_exprs = [f"xxhash64({keys_sql}) AS _hash", f"struct({keys_sql}) AS _group"]
    joined_df = df.selectExpr("*", *key_exprs).join(
        summary_df.selectExpr("*", *key_exprs).drop(*keys), ["_hash", "_group"], how
    )
    return joined_df.drop("_hash", "_group")


def _key_columns(key: Key) -> dict[str, Column]:
    return {
        f"_key{i}": F.col(column) if isinstance(column, str) else column
        for i, column in enumerate(key)
    }


def filter_new_records(
    batch_df: DataFrame, existing_df: DataFrame, key: Key
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing_df``. Keys containing a null never match.

    ``key`` holds column names or expressions that are valid on both sides, such as ``F.upper("vin")``.
    """
    key_cols = _key_columns(key)
    key_not_null = reduce(and_, map(F.isnotnull, key_cols))
    existing_keys = (
        existing_df.withColumns(key_cols)
        .select(*key_cols)
        .filter(key_not_null)
        .distinct()
    )
    return join_summary(
        batch_df.withColumns(key_cols), existing_keys, list(key_cols), "left_anti"
    ).drop(*key_cols)


def filter_first_inserts(
    df: DataFrame, key: Key, batch_col: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows :func:`filter_new_records` would keep if batches were inserted in ``batch_col`` order.

    Keys in ``existing_df`` are skipped. For any other key, all rows from the earliest batch containing it are
    kept. Keys containing a null never match, so their rows are always kept. One aggregation and one join handle
    any number of batches (for example, one per load or per dealer).

    The earliest batch per key is materialized so that Spark knows its size and can broadcast it when small. The join
    works like :func:`join_summary` but on expressions, so shuffled rows carry no copy or hash of their key.
    """
    key_cols = _key_columns(key)
    key_not_null = reduce(and_, map(F.isnotnull, key_cols))
    keyed_df = df.withColumns(key_cols)
    key_dfs = [keyed_df.select(*key_cols, batch_col, F.lit(True).alias("_free"))]
    if existing_df is not None:
        key_dfs.append(
            existing_df.withColumns(key_cols).select(
                *key_cols, F.lit(False).alias("_free")
            )
        )
    first_batches = materialize(
        stack(key_dfs)
        .filter(key_not_null)
        .groupBy(*key_cols)
        .agg(F.min(batch_col).alias(batch_col), F.bool_and("_free").alias("_free"))
        .filter("_free")
        .select(F.struct(*key_cols, batch_col).alias("_won"))
    )
    join_key = F.struct(
        *[column.alias(name) for name, column in key_cols.items()], batch_col
    )
    joined_df = df.join(
        first_batches,
        [F.xxhash64(join_key) == F.xxhash64("_won"), join_key == F.col("_won")],
        "left",
    )
    return joined_df.filter(
        F.isnotnull("_won") | ~reduce(and_, map(F.isnotnull, key_cols.values()))
    ).drop("_won")


def prune_by_dates(df: DataFrame, dates_df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where each date or timestamp in ``columns`` is null or on a date in the single-column ``dates_df``.

    The dates are pushed down to the scan as range filters, so files for other dates are skipped, even between an
    outlier and the remaining dates. Only distinct dates are collected, so the calendar bounds their number.
    """
    epoch_days = sorted(
        day
        for (day,) in dates_df.toDF("day")
        .dropna()
        .selectExpr("unix_date(day)")
        .distinct()
        .collect()
    )
    gaps = nlargest(
        _DAY_RANGES - 1,
        (pair for pair in pairwise(epoch_days) if pair[1] - pair[0] > 1),
        lambda p: p[1] - p[0],
    )
    bounds = sorted(
        [*epoch_days[:1], *(day for gap in gaps for day in gap), *epoch_days[-1:]]
    )
    for column in columns:
        predicates = [
            f"{column} >= date_from_unix_date({start}) AND {column} < date_from_unix_date({end + 1})"
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        df = df.filter(" OR ".join([f"{column} IS NULL", *predicates]))
    return df


def prune_by_date_strings(df: DataFrame, batch_df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is null or between the batch's minimum and maximum string for some day.

    This is :func:`prune_by_dates` for dates stored as strings. Values that do not start with a date are grouped
    by their first character.
    """
    day_sql = f"coalesce(string(try_cast(left({column}, 10) AS date)), string(least(ascii({column}), 128)))"
    bounds = (
        batch_df.filter(f"{column} IS NOT NULL")
        .groupBy(F.expr(day_sql))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    ranges = sorted(row[1:] for row in bounds)
    predicate = F.isnull(column)
    for chunk in batched(ranges, len(ranges) // _DAY_RANGES + 1):
        predicate |= F.col(column).between(chunk[0][0], max(end for _, end in chunk))
    return df.filter(predicate)


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_date_col: str, right_date_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    Both sides must have at most one row per key and date. They are unioned and ordered by date, which avoids a
    range join and bounds each key's window by the number of calendar days.
    """
    right_cols = [name for name in right.columns if name != key]
    timeline = stack(
        [
            left.withColumns({"_day": F.col(left_date_col), "_asks": F.lit(True)}),
            right.select(
                key,
                F.col(right_date_col).alias("_day"),
                F.lit(False).alias("_asks"),
                F.struct(*right_cols).alias("_match"),
            ),
        ]
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("_day", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = timeline.withColumn(
        "_match", F.last("_match", ignorenulls=True).over(running_window)
    )
    return matched_df.filter("_asks").select(*left.columns, "_match.*")
