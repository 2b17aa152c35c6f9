"""Detect passages from evaluation benchmarks in training documents.

The benchmark is sent to the executors in blocks of bounded size, and each task searches its own partition with
Wu-Manber. A benchmark that fits in one block costs one scan and no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    offsets_to_row_indices,
    lookup_vocab_indices,
    concat_ranges,
    split_words,
)
from feedhouse.llm.frames import column, with_text_results
from feedhouse.llm.wu_manber import WuManber
from feedhouse.operators.columns import stack
from feedhouse.operators.joins import join_summary
from feedhouse.storage.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

BLOCK_CHARS = 1 << 24

_ARRAY_COLUMNS = ("hit_words", "item_ids")
_RESULT_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_CHARS_PER_ITEM = 32


def _distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort 32-bit values within each row, returning a ragged array as (values, offsets)."""
    pairs = np.unique(row_indices.astype(np.int64) << 32 | values)
    return (pairs & 0xFFFFFFFF).astype(np.int32), lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=n_rows)
    )


class _NgramIndex:
    """An index from distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        ngrams = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        patterns, pattern_indices = np.unique(ngrams, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        self.items = list_array(
            *_distinct_per_row(pattern_indices, item_indices, len(patterns))
        )


class _BenchmarkBlock:
    """A searchable block of benchmark items. Short items are indexed separately to keep Wu-Manber shifts long."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode(null_encoding="encode")
        words, offsets = split_words(
            pa.array([text for _, text in items], pa.large_string()), SEPARATORS
        )
        encoded_words = words.dictionary_encode()
        self._item_ids = ids.dictionary
        self._vocabulary = encoded_words.dictionary

        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            n_ngrams = np.where(lengths == length, n_words - length + 1, 0)
            starts = concat_ranges(offsets[:-1], n_ngrams)
            item_indices = np.repeat(ids.indices.to_numpy(), n_ngrams)
            self._windows.append(
                _NgramIndex(
                    encoded_words.indices.to_numpy(), starts, item_indices, int(length)
                )
            )

    def search(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        words, offsets = split_words(texts, SEPARATORS)
        words = lookup_vocab_indices(self._vocabulary, words)
        row_indices = offsets_to_row_indices(offsets)
        is_hit = np.zeros(len(words), bool)
        hit_rows = [row_indices[:0]]
        hit_items = [row_indices[:0]]
        for ngram_index in self._windows:
            starts, patterns = ngram_index.matcher.find(words)
            in_same_row = (
                row_indices[starts]
                == row_indices[starts + ngram_index.matcher.length - 1]
            )
            starts = starts[in_same_row]
            patterns = patterns[in_same_row]
            for i in range(ngram_index.matcher.length):
                is_hit[starts + i] = True
            patterns, pattern_offsets = _distinct_per_row(
                row_indices[starts], patterns, len(texts)
            )
            source_items = ngram_index.items.take(patterns)
            hit_rows.append(
                np.repeat(
                    offsets_to_row_indices(pattern_offsets),
                    source_items.value_lengths(),
                )
            )
            hit_items.append(source_items.flatten().to_numpy())

        hits = np.flatnonzero(is_hit)
        item_indices, item_offsets = _distinct_per_row(
            np.concatenate(hit_rows), np.concatenate(hit_items), len(texts)
        )
        return [
            np.diff(offsets),
            list_array(
                (hits - offsets[row_indices[hits]]).astype(np.int32),
                np.searchsorted(hits, offsets),
            ),
            list_array(self._item_ids.take(item_indices), item_offsets),
        ]


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, window_words: int, block_chars: int
) -> Iterator[_BenchmarkBlock]:
    """Lazily yield at least one benchmark block, starting a new one once the current one reaches ``block_chars``."""
    items, size = [], 0
    non_null_df = benchmark_df.selectExpr(
        "string(item_id)", "string(text) AS text"
    ).filter("text IS NOT NULL")
    for item_id, text in non_null_df.toLocalIterator():
        if size >= block_chars:
            yield _BenchmarkBlock(items, window_words)
            items, size = [], 0
        items.append((item_id, text))
        size += len(text) + _CHARS_PER_ITEM
    yield _BenchmarkBlock(items, window_words)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Annotate each document with its n-gram matches against the benchmark items (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words, or all words of a shorter item; ASCII case and punctuation are
    ignored. The added columns are ``n_words``, ``hit_words`` (zero-based positions of the words in any match) and
    ``item_ids`` (ids of the matched items, as strings). Both arrays are sorted and deduplicated.

    Null and empty texts in either input have no words. Items that share an id count as one item, as do items with a
    null id. An empty benchmark matches nothing. Rows are processed independently, so duplicates are preserved.
    """
    blocks = _iter_benchmark_blocks(benchmark_df, window_words, block_chars)
    result_df = with_text_results(
        documents_df, text_col, next(blocks).search, _RESULT_SCHEMA
    )

    # Each additional block needs its own scan; only the matches are materialized.
    digest = F.sha2(column(text_col).cast("string"), 256).alias("digest")
    extra_hit_dfs = [
        materialize(
            with_text_results(documents_df, text_col, block.search, _RESULT_SCHEMA)
            .select(digest, F.explode(F.array(F.struct(*_ARRAY_COLUMNS))).alias("hits"))
            .filter("size(hits.hit_words) > 0")
        )
        for block in blocks
    ]
    if extra_hit_dfs:
        hits_df = (
            stack(extra_hit_dfs)
            .distinct()
            .groupBy("digest")
            .agg(F.collect_list("hits").alias("hits"))
        )
        row = F.col("row")
        for name in _ARRAY_COLUMNS:
            row = row.withField(
                name,
                F.array_union(
                    f"row.{name}", F.coalesce(F.flatten(f"hits.{name}"), F.array())
                ),
            )
        joined_df = join_summary(
            result_df.select(digest, F.struct("*").alias("row")),
            hits_df,
            ["digest"],
            "left",
        )
        result_df = joined_df.select(row.alias("row")).select("row.*")
    return result_df.withColumns({name: F.sort_array(name) for name in _ARRAY_COLUMNS})


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the other rows unchanged."""
    packed_df = documents_df.select(
        column(text_col).alias("text"), F.struct("*").alias("row")
    )
    return (
        find_contamination(packed_df, benchmark_df, window_words)
        .filter("size(hit_words) = 0")
        .select("row.*")
    )
