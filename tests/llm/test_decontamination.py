import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm.decontamination import drop_contaminated, find_contamination
from feedhouse.llm.jobs import benchmark_overlap
from feedhouse.llm.jobs_sql import BENCHMARK_OVERLAP
from feedhouse.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

QUESTION = "How many Äpfel does the 2nd farmer sell, if he sells 3 a day for a week?"

BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, "a second text under the same id"),
    (10, QUESTION),
    (2, prose(2, 40)),
    (3, "Two words"),
    (4, "ha " * 12),
    (None, "nameless"),
    (5, None),
    (6, "?!"),
]

TEXTS = [
    *EDGE_CASE_TEXTS,
    "HOW-MANY\nÄpfel does... the 2ND farmer sell if he",
    "how many äpfel does the 2nd farmer sell if he",
    "so: How many Äpfel does the",
    "2nd farmer sell, if he sells",
    "ha " * 25 + "nameless two_words twowords",
    "a second text under the same id",
    "a second text under the same id",
    f"{prose(3, 30_000)} {prose(2, 40)} {prose(4, 30_000)} {QUESTION}",
]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def plain_search(text: str | None) -> tuple:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if words[i : i + ngram_size] in ngrams
        ):
            hit_positions |= set(range(start, start + ngram_size))
            item_ids.add(item_id and str(item_id))
    return (
        text,
        len(words),
        sorted(hit_positions),
        sorted(item_ids, key=lambda item_id: item_id or ""),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string").coalesce(
        2
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=50)
@given(st.integers(1, 10), st.integers(2, 5), st.integers(0, 600))
def test_wu_manber_finds_all_occurrences(pattern_length, alphabet_size, n_words):
    rng = np.random.default_rng(n_words)
    words = rng.integers(alphabet_size, size=n_words)
    sampled_patterns = [
        words[i : i + pattern_length]
        for i in range(0, n_words - pattern_length + 1, 61)
    ]
    patterns = np.unique(
        [*sampled_patterns, *rng.integers(alphabet_size, size=(4, pattern_length))],
        axis=0,
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (i, pattern_ids[window])
        for i in range(n_words)
        if (window := tuple(words[i : i + pattern_length])) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(words), strict=True)) == expected


def test_shift_table_prunes_most_start_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=(5000, 10)))
    assert len(matcher.possible_starts(rng.integers(1000, size=100_000))) < 1000


@pytest.mark.parametrize("block_chars", [10_000, 250])
def test_hits_match_brute_force_search_regardless_of_block_size(
    spark, benchmark, block_chars
):
    df = with_conflicting_columns(
        documents(spark, ((None, text) for text in TEXTS)), "hit_words", "hits"
    )
    actual_df = find_contamination(df, benchmark, block_chars=block_chars)
    assert actual_df.columns == [*df.columns, "n_words", "item_ids"]
    assert_same_rows(
        actual_df.select("text", "n_words", "hit_words", "item_ids").collect(),
        map(plain_search, TEXTS),
    )


def test_only_contaminated_rows_are_dropped_in_one_pass(spark, benchmark):
    df = with_conflicting_columns(documents(spark, enumerate(TEXTS)), "hit_words")
    clean_df = drop_contaminated(df, benchmark)
    assert get_executed_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.collect() == [
        row for row in df.collect() if not plain_search(row.text)[2]
    ]


def test_handles_empty_benchmark_or_documents(spark, benchmark):
    df = documents(spark, [(1, QUESTION)])
    assert find_contamination(df, benchmark.limit(0)).collect() == [
        (1, QUESTION, 17, [], [])
    ]
    assert find_contamination(df.limit(0), benchmark).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, small_dir).collect(), expected)
