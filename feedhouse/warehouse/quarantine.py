"""Holding back batches with a value that cannot be typed. A batch loads whole or not at all."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.feeds import arrival_order_columns
from feedhouse.functions.casts import TextType
from feedhouse.operators.columns import (
    as_array,
    group_columns_by_kind,
    with_non_null_column,
)
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize


def _has_invalid_value(types: Mapping[str, TextType]) -> Column:
    return reduce(
        or_,
        (
            F.exists(as_array(names), kind.is_bad)
            for kind, names in group_columns_by_kind(types).items()
        ),
    )


def find_invalid_values(rows: DataFrame, types: Mapping[str, TextType]) -> DataFrame:
    """One row per bad value: where it stands, its ``raw_value`` and the type that was ``expected``."""
    cells = rows.filter(_has_invalid_value(types)).unpivot(
        [*arrival_order_columns(rows), "batch_id"],
        list(types),
        "column_name",
        "raw_value",
    )
    findings = [
        F.when(F.col("column_name").isin(names) & kind.is_bad("raw_value"), kind.name)
        for kind, names in group_columns_by_kind(types).items()
    ]
    return with_non_null_column(cells, "expected", F.coalesce(*findings))


def find_invalid_batches(rows: DataFrame, types: Mapping[str, TextType]) -> DataFrame:
    """The id of each batch with a bad value.

    The list is stored so that its size is known: it is broadcast while it is short, and joined otherwise.
    """
    return materialize(
        rows.filter(_has_invalid_value(types)).select("batch_id").distinct()
    )


def split_batches(rows: DataFrame, unsound: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the sound batches, and those of the batches named in ``unsound``."""
    return join_summary(rows, unsound, ["batch_id"], "left_anti"), rows.join(
        unsound, "batch_id", "left_semi"
    )


def filter_valid_batches(rows: DataFrame, types: Mapping[str, TextType]) -> DataFrame:
    """The rows of the batches without a bad value."""
    return split_batches(rows, find_invalid_batches(rows, types))[0]
