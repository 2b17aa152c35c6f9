"""Arrow and numpy helpers for the work inside one task.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Working memory is a multiple of the input, so a task takes its rows about this many bytes at a time.
SLICE_BYTES = 1 << 21

_BYTES_PER_ROW = 256
_LOWER_CASE = bytes(range(256)).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row, as floats; 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=np.float64)
    return sums


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive runs of rows whose sizes add up to ``most`` or less. A larger row is a run of its own."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_batch_slices(
    column: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of texts, or of lists of numbers, that are bounded both in bytes and in rows."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (8 if is_list else 1)
    return slice_by_size(sizes + _BYTES_PER_ROW, most_bytes)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as a ragged array of bytes. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words between ASCII ``separators``, with A-Z lower-cased, as a ragged array with a row per text."""
    data, text_bounds = utf8_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_bounds] = False
    firsts = np.flatnonzero(in_word & ~continues[:-1])
    lasts = np.flatnonzero(in_word & ~continues[1:])
    words = binary_array(
        raw.translate(_LOWER_CASE, separators), lengths_to_offsets(lasts - firsts + 1)
    )
    return words, np.searchsorted(firsts, text_bounds)


def lookup_vocab_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """The index of each word in the vocabulary, or the vocabulary's length if it is not there."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
