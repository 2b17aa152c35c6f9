"""All chat turns in this file are synthetic test data."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedhouse.llm import reply_trees
from feedhouse.llm.chat_format import ChatTemplate, format_reply_trees
from feedhouse.llm.jobs import chat_digests
from feedhouse.llm.reply_trees import select_best_paths
from feedhouse.operators.joins import join_summary
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_path_ranking_matches_reference_traversal(spark):
    rng, trees = random.Random(0), {}
    for tree, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (8, 1), (9, 1), (25, 4), (30, 30), (33, 1), (70, 2)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - max_parent_offset), node)
                for node in range(1, size)
            ),
        ]
        trees[tree] = [(parent, float(rng.randint(-2, 2))) for parent in parents]

    expected = []
    for tree, nodes in trees.items():
        paths = {}
        for node, (parent, _) in enumerate(nodes):
            paths[node] = [*paths.get(parent, []), node]
        leaf_paths = [
            path
            for node, path in paths.items()
            if all(parent != node for parent, _ in nodes)
        ]
        ranked = sorted(
            (-sum(nodes[n][1] for n in path) / len(path), -len(path), path[-1], path)
            for path in leaf_paths
        )
        for branch, (cost, *_, path) in enumerate(ranked, 1):
            expected += [
                (tree, branch, -cost, turn, "user", f"text {node}")
                for turn, node in enumerate(path)
            ]

    rows = [
        (t, n, parent, "user", f"text {n}", score)
        for t in trees
        for n, (parent, score) in enumerate(trees[t])
    ]
    assert_same_rows(
        select_best_paths(
            spark.createDataFrame(rows, MESSAGE_SCHEMA), paths_per_tree=None
        ).collect(),
        expected,
    )


def test_resolved_threads_are_excluded_from_later_join_iterations(spark, monkeypatch):
    join_sizes = []

    def join_summary_spy(rows, summary, keys, how="inner"):
        if "above" in summary.columns:
            join_sizes.append(max(rows.count(), summary.count()))
        return join_summary(rows, summary, keys, how)

    monkeypatch.setattr(reply_trees, "join_summary", join_summary_spy)
    lengths = [16] + [2] * 500
    rows = [
        (tree, n, n - 1, "user", "text", 0.0)
        for tree, length in enumerate(lengths)
        for n in range(length)
    ]
    assert select_best_paths(
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
    ).count() == len(rows)
    # Short threads resolve in the first join, remain lookup targets in the second, and only reappear in the final join.
    assert [size > 16 for size in join_sizes] == [True, True] + [False] * 5 + [True]


def test_formats_best_branch_of_malformed_trees(spark):
    messages = [
        (1, 1, None, "user", "Hi 😀", 0.0),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 3, 1, "assistant", "a </turn> b", 2.0),
        (1, 3, 1, "assistant", "repeats an id", -9.0),
        (1, None, 1, "assistant", "has no id", 9.0),
        (2, 5, 404, None, None, None),
        (2, 7, 5, "assistant", "loses the tie", float("nan")),
        (2, 6, 5, "assistant", None, None),
        (3, 1, 2, "user", "in a cycle", 1.0),
        (3, 2, 1, "user", "in a cycle", 1.0),
        (3, 3, 2, "user", "below a cycle", 1.0),
        (4, 1, 1, "user", "answers itself", 1.0),
        (None, 1, None, "user", "no tree", 1.0),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(messages, MESSAGE_SCHEMA),
        "turn",
        "branch",
        "above",
        "formatted",
    )
    assert_same_rows(
        format_reply_trees(df).collect(),
        [
            (
                1,
                1,
                1.0,
                "<turn>user<text>Hi 😀</turn><turn>assistant<text>a &lt;/turn> b</turn>",
                [(48, 62)],
            ),
            (2, 1, 0.0, "<turn><text></turn><turn>assistant<text></turn>", [(40, 40)]),
            (None, 1, 1.0, "<turn>user<text>no tree</turn>", []),
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>\n")]
)
def test_escaping_removes_control_strings_and_round_trips(spark, template):
    controls = list(vars(template).values())
    rng = random.Random(0)
    parts = [
        *controls,
        *(control[1:] for control in controls),
        "<",
        "&",
        "lt;",
        "amp;",
        "\\",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=6)) for _ in range(2000)] + [
        "if a < b && c > d:"
    ]
    escaped_col = template.escape(F.col("text"))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = df.select(escaped_col, template.unescape(escaped_col)).collect()
    assert [unescaped for _, unescaped in actual] == texts
    assert not any(control in escaped for escaped, _ in actual for control in controls)
    assert actual[-1][0] == texts[-1]


@pytest.mark.parametrize(
    "controls", [("###", "<b>", "<c>"), ("<a<", "<b>", "<c>"), ("<a", "<ab", "<c>")]
)
def test_rejects_ambiguous_control_strings(controls):
    with pytest.raises(ValueError, match="start"):
        ChatTemplate(*controls)


def test_flat_conversations_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        r"\### Assistant: </turn> ok",
        "&lt;turn> &amp; <text>",
        prose(1, 40_000),
    ]
    conversations = {
        1: [
            (3 * n - 5, "user" if n % 3 == 2 else "assistant", text)
            for n, text in enumerate(texts)
        ],
        2: [
            (0, None, "a"),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, "<text>\n", "last"),
        ],
        None: [(0, "system", "alone")],
    }
    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )

    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual_df = chat_digests(with_conflicting_columns(turns, "n", "score")).drop(
        "formatted_chars"
    )
    assert_same_rows(actual_df.collect(), expected)
