import random
import zlib
from collections import Counter
from math import log, log10

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedhouse.llm.arrays import lengths_to_offsets
from feedhouse.llm.gru import END, PADDING, Network, frequency_classes
from feedhouse.llm.jobs import language_model_scores
from feedhouse.llm.language_model import Settings, score_documents, train_language_model
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_on_whitespace,
    with_conflicting_columns,
)

COUNTS = np.array([30.0, 200, 9, 7, 5, 3, 2, 2, 1])
HIDDEN, CLASSES = 4, 3


@pytest.fixture
def network() -> Network:
    return Network(COUNTS, HIDDEN, CLASSES)


@pytest.fixture
def vector(network) -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.5, network.n_weights)


def tokenize(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(text), None]


def reference_counts(text: str | None, counts: Counter) -> tuple[int, int, float]:
    tokens = tokenize(text)
    total = counts.total() + len(counts) + 1
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        sum(log10((counts[t] + 1) / total) for t in tokens),
    )


def reference_log_likelihood(weights: dict, symbols: np.ndarray) -> float:
    """Compute the log-likelihood directly from the GRU equations, one token at a time."""

    def log_softmax(matrix: np.ndarray, index: int) -> float:
        logits = matrix @ np.append(state, 1)
        return logits[index] - np.log(np.exp(logits).sum())

    bounds, state, total = frequency_classes(COUNTS, CLASSES), np.zeros(HIDDEN), 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = np.split(
            weights["input"] @ np.append(weights["embedding"][:, prev_symbol], 1), 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(bounds, symbol, "right") - 1
        symbol_weights = weights["symbols"][bounds[class_id] : bounds[class_id + 1]]
        total += log_softmax(weights["classes"], class_id) + log_softmax(
            symbol_weights, symbol - bounds[class_id]
        )
    return total


def test_gradient_matches_finite_differences(network, vector):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(len(COUNTS), size=(2, 6, 5))
    targets[4:, 4], state = PADDING, rng.normal(size=(HIDDEN, 5))

    def loss(flat_weights: np.ndarray) -> float:
        return -network.read_window(
            network.unpack(flat_weights), inputs, targets, state
        )[0].sum()

    gradient = np.zeros_like(vector)
    network.read_window(
        network.unpack(vector), inputs, targets, state, network.unpack(gradient)
    )
    numerical_gradient = [
        (loss(vector + step) - loss(vector - step)) / 2e-6
        for step in 1e-6 * np.eye(len(vector))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_factored_softmax_sums_to_one(network, vector):
    all_symbols = np.arange(len(COUNTS))[None, :]
    state = np.full((HIDDEN, len(COUNTS)), 0.3)
    log_probs, _ = network.read_window(
        network.unpack(vector), np.full_like(all_symbols, 4), all_symbols, state
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_windowed_log_likelihood_matches_full_sequence_reference(network, vector):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, len(COUNTS), size=n), END)
        for n in [700, 0, 45, *[2] * 520, 17]
    ]
    actual = network.log_likelihoods(
        vector, np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network.unpack(vector), seq) for seq in sequences]
    )


def test_model_learns_word_order_and_long_range_dependencies(spark):
    def make_sentence(topic: str) -> str:
        return f"{topic} and so on {topic}s"

    rng = random.Random(0)
    texts = [
        " ".join(make_sentence(rng.choice(["cat", "dog"])) for _ in range(20))
        for _ in range(600)
    ]
    settings = Settings(stage_ends=(0.3, 0.6, 1), learning_rate=0.03)
    model = train_language_model(documents(spark, enumerate(texts)), settings)
    eval_texts = ["cat and so on cats", "cat and so on dogs", "on cats so cat and"]
    correct, mismatched, shuffled = sorted(
        score_documents(documents(spark, enumerate(eval_texts)), model).collect()
    )
    assert correct.base_score == pytest.approx(shuffled.base_score)
    assert correct.score > mismatched.score + 1 > shuffled.score + 3
    assert correct.score > correct.base_score + 1


def test_counts_are_exact_for_broadcast_and_joined_vocabulary(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        f"{'long' * 20} " * 99,
        *(prose(seed, 300) for seed in range(10)),
    ]
    settings = Settings(
        hidden=4, classes=3, network_words=8, shipped_words=60, stage_ends=(1,)
    )
    model = train_language_model(
        with_conflicting_columns(documents(spark, enumerate(train_texts)), "word"),
        settings,
    )
    assert 8 < len(model.vocabulary.words) <= 60
    assert max(map(len, model.vocabulary.words.to_pylist())) <= 64

    rows = [
        *enumerate(train_texts),
        (None, "unseen words"),
        (None, None),
        (1, "same id"),
        (99, prose(99, 30_000)),
    ]
    scored = score_documents(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert_same_rows(
        [row[:4] for row in scored],
        [(doc_id, *reference_counts(text, counts)) for doc_id, text in rows],
    )

    symbols = {None: END} | {
        word.decode(): n
        for n, word in enumerate(model.vocabulary.words[:8].to_pylist(), 2)
    }
    rare_total = (
        sum(count + 1 for word, count in counts.items() if word not in symbols) + 1
    )
    tokens = tokenize(rows[-1][1])
    token_ids = np.array([symbols.get(token, 1) for token in tokens])
    expected = model.network.log_likelihoods(
        model.weights, token_ids, np.array([0, len(token_ids)])
    )[0] / log(10)
    expected += sum(
        log10((counts[token] + 1) / rare_total)
        for token in tokens
        if token not in symbols
    )
    assert [row.score for row in scored if row.doc_id == 99] == [
        pytest.approx(expected)
    ]


def test_model_trains_on_empty_input(spark):
    df = documents(spark, [(1, "two words"), (2, None)])
    model = train_language_model(df.limit(0))
    for row, n_tokens in zip(
        sorted(score_documents(df, model).collect()), (3, 1), strict=True
    ):
        assert row[1:] == (n_tokens, 0, 0, pytest.approx(n_tokens * log10(0.5)))
    assert score_documents(df.limit(0), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    scored = language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.held_out,
                row.train_tokens,
                row.n_tokens,
                row.n_known,
                row.base_score,
            )
            for row in scored
        ],
        [
            (
                doc_id,
                doc_id in held_out_ids,
                counts.total(),
                *reference_counts(text, counts),
            )
            for doc_id, text in texts.items()
        ],
    )
    assert sum(
        row.score > row.base_score for row in scored if row.held_out
    ) > 0.75 * len(held_out_ids)
