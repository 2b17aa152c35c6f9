"""Score documents with a recurrent language model trained on the corpus itself.

Texts are split on whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended. The network predicts
EOS, the most frequent words, and a single rare-word symbol. That symbol's probability is distributed over the other
words by their exact counts with add-one smoothing, including one pseudocount for unseen words, so the model is a
distribution over all texts.

Spark counts every word. Training is data-parallel over all texts, with weights averaged across tasks after each
stage. A bounded number of frequent word counts is broadcast to the tasks. The remaining counts are looked up with a
join, which frequent words therefore cannot skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    lookup_vocab_indices,
    row_sums,
    iter_batch_slices,
    split_words,
)
from feedhouse.llm.frames import (
    VECTOR_CHUNK_SCHEMA,
    column,
    sum_vectors,
    chunk_vector,
    with_text_results,
)
from feedhouse.llm.gru import END, Network
from feedhouse.storage.scratch import materialize

_RARE_WORD_ID = 1
_FIRST_WORD_ID = 2
_EOS_TOKEN = b""

# Longer words are never broadcast, which also bounds the broadcast size in bytes. They are looked up with the join.
_BROADCAST_WORD_BYTES = 64

_SLICE_BYTES = 1 << 22
_COUNTING_BYTES = 1 << 23
_SCORING_BYTES = 1 << 25


@dataclass(frozen=True)
class Settings:
    """Model size and training hyperparameters.

    ``network_words`` caps the network's vocabulary, and ``shipped_words`` caps the word counts broadcast to every
    task. Each text is used in exactly one stage; ``stage_ends`` are the cumulative fractions of the texts after
    which weights are averaged across tasks. Backpropagation is truncated to at most ``window_steps`` tokens.
    """

    hidden: int = 16
    classes: int = 32
    network_words: int = 2048
    shipped_words: int = 200_000
    window_steps: int = 16
    learning_rate: float = 0.01
    stage_ends: tuple[float, ...] = (0.125, 1.0)
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in descending count order, plus totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    n_network_words: int
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> int:
        """The sum of add-one smoothed counts over all tokens, including the pseudocount for unseen words."""
        return self.n_tokens + self.n_distinct + 1

    def symbol_counts(self) -> np.ndarray:
        """Return the add-one smoothed counts of EOS, all rare words combined, and each word in the network."""
        frequent_counts = self.counts[: self.n_network_words] + 1
        rare_count = (
            self.smoothed_total
            - frequent_counts.sum()
            - (self.n_texts + 1 if self.n_texts else 0)
        )
        return np.array([self.n_texts + 1, rare_count, *frequent_counts], np.float64)

    def symbols(self, ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert the word ranks of a batch of texts to network symbol ids, appending EOS to each text."""
        return np.insert(
            np.where(
                ranks < self.n_network_words, ranks + _FIRST_WORD_ID, _RARE_WORD_ID
            ),
            offsets[1:],
            END,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` is a materialized table of every ``word`` and its ``count``."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    network: Network
    weights: np.ndarray


def _text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Array]:
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_batch_slices(batch["text"], max_bytes)
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in _text_slices(batches, _COUNTING_BYTES):
            words, counts = split_words(text_batch)[0].value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
            yield pa.record_batch({"word": [_EOS_TOKEN], "count": [len(text_batch)]})

    return (
        texts.mapInArrow(count_partition, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _vocabulary(word_counts: DataFrame, settings: Settings) -> Vocabulary:
    """Collect the most frequent words, using the lowest count threshold that keeps at most ``shipped_words``.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    is_eos = F.length("word") == len(_EOS_TOKEN)
    is_short = F.length("word").between(1, _BROADCAST_WORD_BYTES)
    histogram = (
        word_counts.groupBy(F.col("count").alias("times"), is_eos, is_short)
        .count()
        .toArrow()
    )
    freqs, eos_mask, short_mask, n_words = (
        col.to_numpy() for col in histogram.sort_by([("times", "descending")]).columns
    )
    excluded_freqs = freqs[short_mask][
        np.cumsum(n_words[short_mask]) > settings.shipped_words
    ]
    top_words = word_counts.filter(
        is_short & (F.col("count") > int(excluded_freqs.max(initial=0)))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return Vocabulary(
        words=top_words["word"].combine_chunks().cast(pa.large_binary()),
        counts=top_words["count"].to_numpy(),
        n_network_words=min(settings.network_words, len(top_words)),
        n_texts=int(freqs[eos_mask].sum()),
        n_tokens=int(freqs @ n_words),
        n_distinct=int(n_words.sum()),
    )


def _train_stage(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: Network,
    weights: np.ndarray,
    settings: Settings,
) -> np.ndarray:
    """Train each partition from the same initial weights and average the results, weighted by token count."""

    def iter_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for text_batch in _text_slices(batches, _SLICE_BYTES):
            words, offsets = split_words(text_batch)
            yield vocabulary.symbols(
                lookup_vocab_indices(vocabulary.words, words), offsets
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_weights, n_tokens = network.train(
            weights,
            iter_symbols(batches),
            settings.window_steps,
            settings.learning_rate,
        )
        if n_tokens:
            yield chunk_vector(np.append(new_weights, 1.0) * n_tokens)

    sums = sum_vectors(
        texts.mapInArrow(train_partition, VECTOR_CHUNK_SCHEMA), len(weights) + 1
    )
    return (sums[:-1] / sums[-1]).astype(weights.dtype) if sums[-1] else weights


def train_language_model(
    documents: DataFrame, settings: Settings = Settings(), text: str = "text"
) -> LanguageModel:
    """Train a language model on all documents. Nulls are treated as empty texts, and duplicates are not removed.

    With no input rows, the model gives EOS and an unseen word equal probability. The weights vary slightly with
    the input partitioning; the counts do not.
    """
    texts = documents.select(column(text).cast("string").alias("text"))
    word_counts = materialize(_count_tokens(texts))
    vocabulary = _vocabulary(word_counts, settings)
    network = Network(vocabulary.symbol_counts(), settings.hidden, settings.classes)
    weights = network.initial_weights(settings.seed)
    split_key = F.pmod(F.xxhash64("text", F.lit(settings.seed)), 1 << 20) / (1 << 20)
    for low, high in pairwise([0.0, *settings.stage_ends]):
        weights = _train_stage(
            texts.filter((split_key >= low) & (split_key < high)),
            vocabulary,
            network,
            weights,
            settings,
        )
    return LanguageModel(vocabulary, word_counts, network, weights)


def _with_partial_scores(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the score terms that need no join, and list words outside the broadcast vocabulary in ``unshipped``.

    ``log_counts`` sums log10(count + 1) over the remaining tokens, and ``rare_log_counts`` over their rare subset.
    """
    vocabulary = model.vocabulary
    network = model.network
    weights = model.weights

    def lookup_tokens(texts: pa.Array, log_counts: np.ndarray) -> pa.RecordBatch:
        words, offsets = split_words(texts)
        ranks = lookup_vocab_indices(vocabulary.words, words)
        word_log_counts = log_counts.take(ranks)
        is_rare = ranks >= vocabulary.n_network_words
        oov_indices = np.flatnonzero(ranks == len(vocabulary.words))
        columns = {
            "symbols": list_array(
                vocabulary.symbols(ranks, offsets), offsets + np.arange(len(offsets))
            ),
            "n_tokens": np.diff(offsets) + 1,
            "n_rare": row_sums(is_rare, offsets),
            "log_counts": row_sums(word_log_counts, offsets)
            + log10(vocabulary.n_texts + 1),
            "rare_log_counts": row_sums(word_log_counts * is_rare, offsets),
            "unshipped": list_array(
                words.take(oov_indices).cast(pa.binary()),
                np.searchsorted(oov_indices, offsets),
            ),
        }
        return pa.record_batch(columns)

    def score_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
        encoded = pa.concat_batches(
            [
                lookup_tokens(texts[chunk], log_counts)
                for chunk in iter_batch_slices(texts, _SLICE_BYTES)
            ]
        )
        symbols = encoded["symbols"].flatten().to_numpy()
        offsets = lengths_to_offsets(encoded["n_tokens"].to_numpy())
        return [
            network.log_likelihoods(weights, symbols, offsets) / log(10),
            *encoded.columns[1:],
        ]

    schema = (
        "symbol_score double, n_tokens long, n_rare double, log_counts double, rare_log_counts double, "
        "unshipped array<binary>"
    )
    return with_text_results(documents, "text", score_batch, schema, _SCORING_BYTES)


def score_documents(
    documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the key, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the model's log10 probability of the full text, without truncation. ``base_score`` is the same under
    an add-one smoothed unigram baseline, and ``n_known`` counts the tokens seen in training. A null or empty text
    is scored as EOS alone. Rows with duplicate or null keys are scored independently; other columns are ignored.
    """
    partials = _with_partial_scores(
        documents.select(column(key).alias("id"), column(text).alias("text")), model
    )
    partials = materialize(
        partials.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    word_hash = F.xxhash64("word").alias("hash")
    oov_words = partials.select("row", F.explode("unshipped").alias("word")).select(
        "*", word_hash
    )
    oov_stats = (
        oov_words.join(model.word_counts.select("*", word_hash), ["hash", "word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") + 1)).alias("found_logs"),
        )
    )
    n_in_vocab = (
        F.col("n_tokens") - F.size("unshipped") - (0 if model.vocabulary.n_texts else 1)
    )
    joined = (
        partials.withColumn("n_shipped", n_in_vocab)
        .drop("unshipped")
        .join(oov_stats, "row", "left")
    )
    log_total = log10(model.vocabulary.smoothed_total)
    log_rare_total = log10(model.vocabulary.symbol_counts()[_RARE_WORD_ID])
    return joined.fillna(0, ["n_found", "found_logs"]).select(
        F.col("id").alias(key),
        "n_tokens",
        F.expr("n_shipped + n_found").alias("n_known"),
        (F.expr("log_counts + found_logs") - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (
            F.expr("symbol_score + rare_log_counts + found_logs")
            - F.col("n_rare") * log_rare_total
        ).alias("score"),
    )
