"""Document-level text quality statistics for any language with space-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feedhouse.llm.arrays import (
    list_array,
    offsets_to_row_indices,
    row_sums,
    split_words,
    utf8_bytes,
)
from feedhouse.llm.frames import map_column

# Character classes measured as a fraction of each text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "symbols": "".join(char for char in string.punctuation if char not in ".,;:"),
}

STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "stutters",
    "repeated_words",
    "top_word",
    "repeated_lines",
    "top_line",
)


def _repetition_ratios(ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return per-row duplicate ratios, overall and for the most frequent value. First occurrences do not count."""
    pairs, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | ids, return_counts=True
    )
    total_repeats, max_repeats = np.zeros((2, len(offsets) - 1), np.int64)
    np.add.at(total_repeats, pairs >> 32, counts - 1)
    np.maximum.at(max_repeats, pairs >> 32, counts - 1)
    return [
        count / np.maximum(np.diff(offsets), 1)
        for count in (total_repeats, max_repeats)
    ]


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, byte_offsets = utf8_bytes(texts)
    raw = data.tobytes()
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    char_ratios = []
    for characters in _CHARACTER_CLASSES.values():
        in_class = np.frombuffer(
            raw.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )
        char_ratios.append(
            np.diff(np.searchsorted(np.flatnonzero(in_class), byte_offsets)) / n_bytes
        )

    (words, word_offsets), (lines, line_offsets) = split_words(texts), split_words(
        texts, b"\r\n"
    )
    word_ids, line_ids = (
        parts.dictionary_encode().indices.to_numpy() for parts in (words, lines)
    )
    n_words = np.maximum(np.diff(word_offsets), 1)
    word_lengths = pc.binary_length(words).to_numpy()
    repeats_previous = np.zeros(len(words) + 1, bool)
    repeats_previous[1:-1] = word_ids[1:] == word_ids[:-1]
    repeats_previous[word_offsets] = False

    columns = [
        *np.sqrt(char_ratios),
        np.log1p(np.diff(word_offsets)),
        np.log1p(row_sums(word_lengths, word_offsets) / n_words),
        np.log1p(np.diff(word_offsets) / np.maximum(np.diff(line_offsets), 1)),
        row_sums(word_lengths <= 3, word_offsets) / n_words,
        row_sums(repeats_previous[:-1], word_offsets) / n_words,
        *_repetition_ratios(word_ids, word_offsets),
        *_repetition_ratios(line_ids, line_offsets),
    ]
    return list_array(
        np.column_stack(columns).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` as an array of finite doubles. All values are 0 for null or empty text.

    In order: the square roots of four character class ratios; log1p of word count, mean word length and mean words
    per line; the fractions of words that are at most three bytes long and that repeat the previous word; and the
    duplicate ratios for words and for lines, both overall and for the most frequent value.
    """
    return map_column(text.cast("string"), _compute_statistics, "array<double>")
