"""Graph algorithms over group memberships that avoid enumerating the member pairs within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordered import number_rows
from feedhouse.session import shuffle_partitions
from feedhouse.storage.scratch import materialize

# Each member bitmap block is stored as 64-bit columns, which a hash aggregate can update in place.
_BITMAP_WORD_COLUMNS = [f"_word{i}" for i in range(16)]
_BLOCK_SIZE = 64 * len(_BITMAP_WORD_COLUMNS)


def deduplicate_groups(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Remove redundant groups while preserving connectivity, identifying each group by a single ``link`` column.

    Single-member groups are dropped and groups with identical members are merged. Duplicates are detected by
    group size and a 128-bit fingerprint of the members.
    """
    members = memberships.select(*group_cols, member_col).distinct()
    hash_aggs = [
        F.bit_xor(F.xxhash64(F.lit(salt), member_col)).alias(salt)
        for salt in ("upper", "lower")
    ]
    fingerprints = members.groupBy(*group_cols).agg(
        F.struct(F.count("*").alias("size"), *hash_aggs).alias("link")
    )
    return (
        join_summary(members, fingerprints.filter("link.size > 1"), group_cols)
        .select(member_col, "link")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _contract(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, flattening the components while preserving connectivity."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star = join_summary(edges, min_neighbours, ["low"], "left")
    large_star = large_star.select(
        "high", F.coalesce("lowest", "low").alias("low")
    ).distinct()
    edges_with_min = join_summary(large_star, _min_neighbours(large_star), ["high"])
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract ``high``-to-``low`` edges until each node points directly to the minimum node of its component.

    Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    grows logarithmically with path length.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_contract(edges))
    return edges


def connected_components(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Label each member with the minimum member reachable through shared groups, as ``component``.

    A component's minimum member is omitted from the result. Within a group, edges go only to its minimum member.
    """
    min_members = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("low"))
    edges = join_summary(memberships, min_members, group_cols).select(
        F.col(member_col).alias("high"), "low"
    )
    return contract_to_stars(edges.filter("high != low").distinct()).toDF(
        member_col, "component"
    )


def count_partners(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return the exact number of other members that share a group with each member, as ``partners``.

    Each group is encoded as a sparse bitmap of its members, and a member's partners are the union of its
    groups' bitmaps. One row therefore represents up to 1,024 partners, and a large group is distributed
    across tasks by block.
    """
    member_indices = number_rows(
        memberships.select(member_col).distinct(), "_seat", start=0
    )
    indexed_df = memberships.join(member_indices, member_col).withColumn(
        "_block", F.expr(f"_seat DIV {_BLOCK_SIZE}")
    )

    word_index = f"_seat % {_BLOCK_SIZE} DIV 64"
    bit_mask = "shiftleft(1L, CAST(_seat % 64 AS INT))"
    word_aggs = [
        f"bit_or(IF({word_index} = {i}, {bit_mask}, 0L)) AS {word}"
        for i, word in enumerate(_BITMAP_WORD_COLUMNS)
    ]
    bitmaps = materialize(
        indexed_df.groupBy(*group_cols, "_block").agg(*map(F.expr, word_aggs))
    )

    partner_blocks = bitmaps.withColumnRenamed("_block", "_partner_block")
    block_pairs = bitmaps.select(*group_cols, "_block").join(
        partner_blocks, list(group_cols)
    )
    partitioned_df = indexed_df.repartition(
        shuffle_partitions(indexed_df.sparkSession), *group_cols, "_block"
    )
    block_counts = (
        partitioned_df.join(block_pairs, [*group_cols, "_block"])
        .groupBy(member_col, "_partner_block")
        .agg(
            F.expr(
                " + ".join(
                    f"bit_count(bit_or({word}))" for word in _BITMAP_WORD_COLUMNS
                )
            ).alias("_members")
        )
    )
    return block_counts.groupBy(member_col).agg(
        (F.sum("_members") - 1).alias("partners")
    )
