"""A double-array trie over byte strings, with search vectorized across all start positions in a text.

See Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (1989). Byte ``b`` transitions from
state ``s`` to state ``base[s] + b`` if ``check[base[s] + b] == s``.
"""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np

_ROOT = 0
_NONE = -1

# Sentinel byte: it never occurs in valid UTF-8, so no state has a transition on it.
_END_OF_TEXT = 0xFF


class _SlotAllocator:
    """Allocates state slots. Cursors only move forward; single children fill the gaps left by sibling groups."""

    def __init__(self):
        self._taken = bytearray([1])
        self._cursors = {"single": 256, "family": 256}

    def __len__(self) -> int:
        return len(self._taken)

    def claim(self, labels: list[int]) -> int:
        """Reserve a free slot for each of the sorted ``labels`` and return their shared base offset."""
        kind = "single" if len(labels) == 1 else "family"
        while True:
            self._taken.extend(
                bytes(max(0, max(self._cursors.values()) + 1024 - len(self._taken)))
            )
            base = self._taken.find(0, self._cursors[kind]) - labels[0]
            self._cursors[kind] = base + labels[0] + 1
            if not any(self._taken[base + label] for label in labels):
                break
        for label in labels:
            self._taken[base + label] = 1
        return base


class DoubleArrayTrie:
    """A trie mapping non-empty byte strings to non-negative integers."""

    def __init__(self, entries: Mapping[bytes, int]):
        allocator = _SlotAllocator()
        bases = {}
        parents = {}
        values = {}
        queue = deque([(_ROOT, 0, sorted(entries))] if entries else [])
        while queue:
            state, depth, keys = queue.popleft()
            if len(keys[0]) == depth:
                values[state], keys = entries[keys[0]], keys[1:]
            if children := {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }:
                bases[state] = allocator.claim(list(children))
                for label, group in children.items():
                    parents[bases[state] + label] = state
                    queue.append((bases[state] + label, depth + 1, group))

        def to_dense(by_state: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(allocator) + 256, fill_value, np.int32)
            array[list(by_state)] = list(by_state.values())
            return array

        self._base = to_dense(bases, 0)
        self._check = to_dense(parents, _NONE)
        self._value = to_dense(values, _NONE)

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and value of every key occurrence in ``data``, shortest keys first."""
        data = np.append(data, np.uint8(_END_OF_TEXT))
        starts = np.arange(len(data) - 1)
        states = np.full(len(starts), _ROOT, np.int32)
        depth = 0
        match_starts = [starts[:0]]
        match_values = [states[:0]]
        while len(starts):
            next_states = self._base.take(states) + data[depth:].take(starts)
            active = np.flatnonzero(self._check.take(next_states) == states)
            starts = starts.take(active)
            states = next_states.take(active)
            depth = depth + 1
            values = self._value.take(states)
            matched = np.flatnonzero(values != _NONE)
            match_starts.append(starts.take(matched))
            match_values.append(values.take(matched))
        return np.concatenate(match_starts), np.concatenate(match_values)
