"""Deduplication and aggregation by key. Null keys are treated as equal throughout.

All of these reduce each group map-side before the shuffle, so a skewed key reaches its reducer
as one row per input task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _sort_key(order_by: Sequence[str]) -> str:
    return (
        _quote_columns(order_by)
        if len(order_by) == 1
        else f"struct({_quote_columns(order_by)})"
    )


def _hash(keys: Sequence[str]) -> str:
    """Hash the keys for use as a leading sort key. Spark's fast sort uses an 8-byte prefix, which many keys share."""
    return f"xxhash64({_quote_columns(keys)})"


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, optimised for the sort-based aggregation of strings and structs."""
    return (
        df.groupBy(F.expr(f"{_hash(keys)} AS _hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` with nulls sorted first.

    ``partition_cols`` must be functionally dependent on the keys. Input that is already partitioned by one of
    these columns is not reshuffled, and the output is sorted by them.
    """
    partition_sql = ", ".join(
        [*map(quoted, partition_cols), _hash(keys), _quote_columns(keys)]
    )
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {_quote_columns(order_by)})"
    )
    return (
        df.withColumn("_place_in_key", row_number)
        .filter("_place_in_key = 1")
        .drop("_place_in_key")
    )


def min_order_key(order_by: Sequence[str]) -> Column:
    """Build an aggregate for the minimum of ``order_by``, as a struct if there are multiple columns."""
    return F.expr(f"min({_sort_key(order_by)})")


def first_non_null_aggs(
    columns: Iterable[str], order_by: Sequence[str]
) -> list[Column]:
    """Build aggregates for each column's first non-null value by ``order_by``. Values may come from different rows."""
    return [
        F.expr(
            f"min_by({name}, CASE WHEN {name} IS NOT NULL THEN {_sort_key(order_by)} END) AS {name}"
        )
        for name in map(quoted, columns)
    ]


def first_row_aggs(columns: Iterable[str], row_id_col: str) -> list[Column]:
    """Build aggregates that take all values, including nulls, from the row with the lowest unique ``row_id_col``.

    Unlike :func:`keep_first`, this needs no sort for numeric and date columns.
    """
    return [
        F.expr(f"min_by({name}, {quoted(row_id_col)}) AS {name}")
        for name in map(quoted, columns)
    ]


def max_aggs(columns: Iterable[str]) -> list[Column]:
    """Build aggregates for each column's maximum non-null value. True is greater than false."""
    return [F.expr(f"max({name}) AS {name}") for name in map(quoted, columns)]


def total(column: Column | str) -> Column:
    """Build a sum aggregate that returns 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def collect_ordered_values(column: str, order_by: str) -> Column:
    """Collect non-null values into an array sorted by ``order_by``, keeping duplicates.

    The aggregation buffer grows with the group, so use this only when the array itself is the result.
    """
    entry = F.when(F.isnotnull(column), F.struct(order_by, column))
    return F.sort_array(F.collect_list(entry))[column]
