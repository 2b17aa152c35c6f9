"""Convert reply trees to conversations by selecting the best root-to-leaf paths.

Paths are found by pointer jumping: each self-join doubles the distance covered, so a thread of ``d`` messages takes
log2(d) joins, and shorter threads drop out of the later ones. These joins carry only ids and sums; texts are
joined in once, for the selected paths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.collapse import keep_first
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to linear reply trees.

    Each row becomes a reply to the previous one. Rows are ordered by turn (nulls last), then by role and text.
    """
    # Rename before the window so that downstream steps can reuse the partitioning by tree_id.
    renamed = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    window = Window.partitionBy("tree_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    numbered = renamed.withColumn("n", F.row_number().over(window))
    return numbered.selectExpr(
        "tree_id",
        "n AS message_id",
        "nullif(n - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _compute_depths_and_jumps(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and cumulative score (``total``) of each message that has a root, and the jump tables.

    Jump table ``k`` maps each message to its ancestor 2^k levels up (``above``), if any. While messages that have a
    root remain unresolved, the shallowest of them is resolved in the next iteration. So if an iteration resolves
    nothing, only messages that lead into cycles remain.

    Each iteration reads only the previous one's output. A message resolved earlier can be needed again only if a
    newly resolved message just joined to it, so that message carries it forward in its ``met`` column.
    """
    state = materialize(
        nodes.selectExpr(
            "tree_id", "id", "parent AS above", "1L AS depth", "score AS total"
        )
    )
    resolved, jump_tables, carryover = [], [], []
    while True:
        n_rows, n_unresolved = state.agg(F.count("*"), F.count("above")).first()
        unresolved = state.filter("above IS NOT NULL")
        resolved.append(
            state.filter("above IS NULL").select("tree_id", "id", "depth", "total")
        )
        if n_unresolved in (0, n_rows):
            return stack(resolved), jump_tables
        jump_tables.append(unresolved.select("tree_id", "id", "above"))
        ancestors = stack(
            [
                state.selectExpr(
                    "tree_id", "id AS above", "struct(above, depth, total) AS rest"
                ),
                *carryover,
            ]
        )
        joined = join_summary(unresolved, ancestors, ["tree_id", "above"]).selectExpr(
            "tree_id",
            "id",
            "IF(rest.above IS NULL, struct(above, rest), NULL) AS met",
            "rest.above",
            "depth + rest.depth AS depth",
            "total + rest.total AS total",
        )
        state = materialize(joined)
        carryover = [
            state.filter("above IS NULL").select("tree_id", "met.*").distinct()
        ]


def _expand_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand the materialized ``leaves`` into one row per ``turn`` of their root-to-leaf paths.

    Jump tables are applied from longest to shortest, with each known turn adding its ancestor at that distance until
    the path is complete. A path enters the joins at the first jump that fits within its length.
    """
    turns = []
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        distance = 1 << level
        known_turns = stack(
            [*turns, leaves.filter(F.col("turn").between(distance, 2 * distance - 1))]
        )
        self_and_ancestor = f"inline(array(struct(id, turn), struct(above AS id, turn - {distance} AS turn)))"
        joined = join_summary(known_turns, jump_table, ["tree_id", "id"], "left")
        turns = [
            joined.selectExpr(
                "tree_id", "branch", "branch_score", self_and_ancestor
            ).filter("id IS NOT NULL")
        ]
    return stack([*turns, leaves.filter("turn = 0")])


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's best root-to-leaf paths, or of all paths if ``paths_per_tree`` is None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``tree_id``, ``branch`` (the path's rank, from 1), ``branch_score``, ``turn`` (from 0),
    ``role`` and ``text``. Paths are ranked by highest mean score, then greatest length, then lowest leaf id.

    A message whose parent is null or missing is a root. Null and NaN scores are treated as 0, and a null ``tree_id``
    forms its own tree. Messages are deduplicated by id within each tree, keeping the highest score. Messages with a
    null id, or whose ancestor chain leads into a cycle, are excluded.
    """
    valid_messages = messages.filter("message_id IS NOT NULL").selectExpr(
        "tree_id",
        "message_id AS id",
        "parent_id",
        "string(role) AS role",
        "string(text) AS text",
        "-nanvl(coalesce(double(score), 0D), 0D) AS cost",
    )
    deduped = materialize(
        keep_first(
            valid_messages, ["tree_id", "id"], ["cost", "parent_id", "role", "text"]
        )
    )
    parents = deduped.selectExpr("tree_id", "id AS parent_id", "id AS parent")
    nodes = deduped.selectExpr("tree_id", "id", "parent_id", "-cost AS score")
    depths, jump_tables = _compute_depths_and_jumps(
        join_summary(nodes, parents, ["tree_id", "parent_id"], "left")
    )

    non_leaves = deduped.selectExpr("tree_id", "parent_id AS id").distinct()
    leaves = join_summary(
        depths, non_leaves, ["tree_id", "id"], "left_anti"
    ).withColumn("mean", F.expr("total / depth"))
    rank = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("depth"), "id")
    )
    ranked_leaves = leaves.select(
        "tree_id",
        rank.alias("branch"),
        F.col("mean").alias("branch_score"),
        "id",
        F.expr("depth - 1 AS turn"),
    )
    if paths_per_tree is not None:
        ranked_leaves = ranked_leaves.filter(F.col("branch") <= paths_per_tree)

    turns = _expand_paths(materialize(ranked_leaves), jump_tables)
    turns_with_text = join_summary(
        turns, deduped.select("tree_id", "id", "role", "text"), ["tree_id", "id"]
    )
    return turns_with_text.select(
        "tree_id", "branch", "branch_score", "turn", "role", "text"
    )
