"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three bytes of ASCII-lowercased
UTF-8. Queries act as prefilters: every text that matches the regex also satisfies its query.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from feedhouse.llm.arrays import utf8_bytes

# Subpatterns that match more strings than this are treated as unknown, which only makes the query less selective.
_MAX_EXACT_MATCHES = 64

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: the AND of ``terms`` if ``needs_all``, otherwise their OR."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(terms: Iterable[bytes | Query]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _contains_any_query(literals: set[bytes]) -> Query:
    return _any_of(
        _all_of(text[pos : pos + 3] for pos in range(len(text) - 2))
        for text in literals
    )


def _concat_match_sets(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXACT_MATCHES:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_match_sets(match_sets: list[set[bytes] | None]) -> set[bytes] | None:
    return (
        None
        if None in match_sets
        or len(union := set().union(*match_sets)) > _MAX_EXACT_MATCHES
        else union
    )


def _sequence_exact_matches(sequence: Iterable[tuple]) -> set[bytes] | None:
    return reduce(_concat_match_sets, map(_node_exact_matches, sequence), {b""})


def _unwrap_group(node: tuple) -> Iterable[tuple] | None:
    """Return a group's subpattern, or None for non-groups and Unicode groups (the index only folds ASCII case)."""
    opcode, argument = node
    return (
        argument[3]
        if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE
        else None
    )


def _node_exact_matches(node: tuple) -> set[bytes] | None:
    """Return all strings that a syntax tree node can match, or None if the set is unknown or too large."""
    opcode, argument = node
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_MATCHES:
        return _union_match_sets(
            [
                _node_exact_matches((syntax.LITERAL, code))
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _union_match_sets([_node_exact_matches(member) for member in argument])
    if opcode is syntax.BRANCH:
        return _union_match_sets(
            [_sequence_exact_matches(branch) for branch in argument[1]]
        )
    if opcode in _REPEATS and argument[1] == 1:
        return _union_match_sets(
            [_sequence_exact_matches(argument[2]), set() if argument[0] else {b""}]
        )
    if opcode in _ZERO_WIDTH_OPS:
        return {b""}
    return (
        None
        if (subpattern := _unwrap_group(node)) is None
        else _sequence_exact_matches(subpattern)
    )


def _node_query(node: tuple) -> Query:
    """Build the trigram query for a node whose exact matches cannot be enumerated."""
    opcode, argument = node
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, argument[1]))
    if opcode in _REPEATS and argument[0] > 0:
        return _sequence_query(argument[2])
    return (
        MATCH_ALL
        if (subpattern := _unwrap_group(node)) is None
        else _sequence_query(subpattern)
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Split a sequence into runs with small exact-match sets and build a query requiring a match from each run."""
    required, run_matches = [], {b""}
    for node in sequence:
        node_matches = _node_exact_matches(node)
        if (extended := _concat_match_sets(run_matches, node_matches)) is not None:
            run_matches = extended
        else:
            required += [
                _contains_any_query(run_matches),
                _node_query(node) if node_matches is None else MATCH_ALL,
            ]
            run_matches = node_matches or {b""}
    return _all_of([*required, _contains_any_query(run_matches)])


def trigram_query(pattern: str) -> Query:
    """Build the query for a pattern in ``re.ASCII`` mode. Return ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


class TrigramIndex:
    """Inverted index mapping each given trigram to the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = utf8_bytes(texts)
        padded = data.tobytes().lower() + bytes(4)
        codes = np.ndarray(len(data), "<u4", padded, strides=(1,)) & 0xFFFFFF
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[self._code(trigram) for trigram in trigrams]] = True

        positions = np.flatnonzero(is_indexed[codes])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        within_text = positions + 3 <= offsets[text_indices + 1]
        self._entries = np.unique(
            (codes[positions].astype(np.int64) << 32 | text_indices)[within_text]
        )
        self._n_texts = len(texts)

    @staticmethod
    def _code(trigram: bytes) -> int:
        return int.from_bytes(trigram, "little")

    def candidates(self, query: bytes | Query) -> np.ndarray:
        """Return the indices of texts that satisfy the query. Posting lists are intersected shortest first."""
        if isinstance(query, bytes):
            start, end = np.searchsorted(
                self._entries, [self._code(query) << 32, self._code(query) + 1 << 32]
            )
            return self._entries[start:end] & 0xFFFFFFFF
        if not query.terms:
            return np.arange(self._n_texts)
        combine = (
            partial(np.intersect1d, assume_unique=True)
            if query.needs_all
            else np.union1d
        )
        return reduce(combine, sorted(map(self.candidates, query.terms), key=len))
