"""Synthetic test texts and pure-Python reference implementations of several operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ("th", "er", "on", "an", "ing", "ble", "sch", "ö", "ción", "é", "ou", "st")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "  leading and  double   spaces ",
    "line\r\nbreaks\n\nand\ttabs",
    "ÄÖÜ İstanbul ſ K\u00a0no-break\u2003em",
    "nul\0inside \x1f \x85",
    "😀 𐍈 梦 \u2581 \ufffd e\u0301",
    "<s> </s> <unk> <0x41>",
    "!?",
    "s" * 3000,
]


def prose(seed: int, n_words: int) -> str:
    """Generate reproducible random sentences from synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    word_variants = (
        [word, f"{word},", f"{word.title()}.", f"{word}.\n"] for word in words
    )
    return " ".join(
        rng.choices(variants, [20, 2, 2, 1])[0] for variants in word_variants
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add string columns whose names collide with the operators' output and internal columns."""
    internal_columns = (
        "id",
        "row",
        "key",
        "count",
        "digest",
        "_hash",
        "_group",
        "_metadata",
        "a.b",
    )
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*internal_columns, *columns)]
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
