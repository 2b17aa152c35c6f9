"""Fuzzy matching at edit distance one, using blocking keys instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import join_summary


def _edit_blocking_keys(text_col: str) -> Column:
    """Build (position, remaining text) blocking keys by deleting zero or one character at each position.

    Two different strings share a key if and only if they differ by one insertion, deletion or substitution.
    """

    def build_key(pos: Column, num_deleted: int) -> Column:
        remainder = F.concat(
            F.left(text_col, pos), F.substr(text_col, pos + 1 + num_deleted)
        )
        return F.struct(pos.alias("place"), remainder.alias("rest"))

    positions = F.sequence(F.lit(0), F.length(text_col))
    return F.flatten(
        F.transform(
            positions, lambda pos: F.array(build_key(pos, 0), build_key(pos, 1))
        )
    )


def join_one_edit_apart(
    df: DataFrame, text_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Join each row to every reference row whose ``reference_col`` is exactly one edit from its ``text_col``.

    Reference values must be distinct, which bounds the matches per blocking key by the size of their alphabet.
    """
    input_keys = df.withColumn("_gap", F.explode(_edit_blocking_keys(text_col)))
    reference_keys = reference_df.withColumn(
        "_gap", F.explode(_edit_blocking_keys(reference_col))
    )
    return (
        input_keys.join(reference_keys, "_gap")
        .filter(F.col(text_col) != F.col(reference_col))
        .drop("_gap")
        .distinct()
    )


def find_spelling_corrections(
    spellings: DataFrame, group_col: str, text_col: str, factor: int
) -> DataFrame:
    """Find each spelling's most frequent neighbour that is one edit away and at least ``factor`` times as frequent.

    ``spellings`` has one row per ``group_col`` and ``text_col``, with its ``count``. Spellings with a correction
    are returned with ``neighbour`` and ``neighbour_count``. Ties go to the lexicographically smallest neighbour.
    """
    if factor <= 1:
        raise ValueError(
            "with a factor of 1 or less a spelling would be its own correction"
        )
    keyed_df = spellings.withColumn("gap", F.explode(_edit_blocking_keys(text_col)))
    sort_key = F.struct(
        (-F.col("count")).alias("negated_count"), F.col(text_col).alias("text")
    )
    top_candidates = keyed_df.groupBy(group_col, "gap").agg(
        F.min(sort_key).alias("leader")
    )
    return (
        join_summary(keyed_df, top_candidates, [group_col, "gap"])
        .filter(-F.col("leader.negated_count") >= factor * F.col("count"))
        .groupBy(group_col, text_col, "count")
        .agg(F.min("leader").alias("leader"))
        .selectExpr(
            group_col,
            text_col,
            "count",
            "leader.text AS neighbour",
            "-leader.negated_count AS neighbour_count",
        )
    )
