"""Wu-Manber search for multiple equal-length patterns in a sequence of word IDs.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from feedhouse.llm.arrays import concat_ranges

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_SLOTS_PER_PATTERN_BITS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Matcher with a shift table and suffix buckets built from ``patterns``, a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._table_bits = len(patterns).bit_length() + _SLOTS_PER_PATTERN_BITS
        self._last_block = self.length - self._block

        words = patterns.ravel()
        starts = np.arange(len(patterns)) * self.length
        max_shift = self._last_block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._hash(words, starts + offset, self._table_bits)] = (
                self._last_block - offset
            )

        keys = self._bucket_keys(words, starts)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_bucket]

    def _hash(self, words: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (hashes ^ words[starts + offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> np.uint64(64 - bits)).astype(np.int64)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by suffix hash and sort by prefix hash, avoiding linear scans of large buckets."""
        prefix_bits = 63 - self._table_bits
        suffix_hash = self._hash(words, starts + self._last_block, self._table_bits)
        return suffix_hash << prefix_bits | self._hash(words, starts, prefix_bits)

    def possible_starts(self, words: np.ndarray) -> np.ndarray:
        """Return start positions that the shift table cannot skip, scanning chunks of the text in lockstep."""
        n_starts = len(words) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(words, cursors + self._last_block, self._table_bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self.possible_starts(words)
        keys = self._bucket_keys(words, starts)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - key_starts
        starts = np.repeat(starts, counts)
        pattern_ids = self._by_bucket[concat_ranges(key_starts, counts)]
        for offset in range(self.length):
            is_match = words[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids
