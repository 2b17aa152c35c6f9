"""SentencePiece encoding (Unigram Viterbi search) and decoding.

See Kudo, "Subword Regularization" (2018). Partitions are encoded independently, without a shuffle. Texts are not
normalised, and out-of-vocabulary characters use byte fallback, so encoding is lossless.
"""

from collections.abc import Sequence
from enum import Enum, auto
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from feedhouse.llm.arrays import (
    binary_array,
    slice_by_size,
    lengths_to_offsets,
    list_array,
    row_sums,
    utf8_bytes,
)
from feedhouse.llm.double_array import DoubleArrayTrie
from feedhouse.llm.frames import column, map_column, with_text_results

# Represents a space inside a piece. One is also prepended to every text, so that all words have the same prefix.
SPACE_MARKER = "\u2581"

# The decoded text of an unknown piece, and the score penalty for an unknown character relative to the rarest piece.
UNKNOWN_TEXT = " \u2047 "
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")
_SLICE_BYTES = 1 << 22
_LATTICE_BYTES = 1 << 16


class PieceType(Enum):
    TEXT = auto()
    BYTE = auto()
    CONTROL = auto()
    UNKNOWN = auto()


class Piece(NamedTuple):
    """A vocabulary entry. Byte pieces have the form ``<0x41>``. Only text pieces use their ``score``."""

    text: str
    score: float = 0.0
    kind: PieceType = PieceType.TEXT

    def surface(self) -> bytes:
        if self.kind is PieceType.BYTE:
            return bytes.fromhex(self.text[3:5])
        surfaces = {
            PieceType.TEXT: self.text.replace(SPACE_MARKER, " "),
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: UNKNOWN_TEXT,
        }
        return surfaces[self.kind].encode()


def read_pieces(model_path: str) -> list[Piece]:
    """Read the pieces of a SentencePiece model file in id order, with log probabilities as scores.

    Unigram scores are used unchanged. BPE scores are integers that encode the merge order, so they are converted
    to log probabilities with Zipf's law, since earlier merges are more frequent.
    """
    model = SentencePieceProcessor(model_file=model_path)

    def get_piece_type(piece_id: int) -> PieceType:
        if model.is_control(piece_id) or model.is_unused(piece_id):
            return PieceType.CONTROL
        return (
            PieceType.BYTE
            if model.is_byte(piece_id)
            else PieceType.UNKNOWN if model.is_unknown(piece_id) else PieceType.TEXT
        )

    pieces = [
        Piece(model.id_to_piece(idx), model.get_score(idx), get_piece_type(idx))
        for idx in range(len(model))
    ]
    text_piece_ids = [
        idx for idx, piece in enumerate(pieces) if piece.kind is PieceType.TEXT
    ]
    if all(pieces[idx].score.is_integer() for idx in text_piece_ids):
        zipf_weights = 1 / np.arange(1, len(text_piece_ids) + 1)
        for idx, score in zip(
            text_piece_ids,
            np.log(zipf_weights / zipf_weights.sum()).tolist(),
            strict=True,
        ):
            pieces[idx] = pieces[idx]._replace(score=score)
    return pieces


class PieceModel:
    """A Unigram tokenizer. Piece ids are indices into the vocabulary, which must contain all 256 byte pieces."""

    def __init__(self, pieces: Sequence[Piece]):
        surfaces = [piece.surface() for piece in pieces]
        byte_to_id, text_to_id = (
            {
                surfaces[idx]: idx
                for idx, piece in enumerate(pieces)
                if piece.kind is kind and surfaces[idx]
            }
            for kind in (PieceType.BYTE, PieceType.TEXT)
        )
        if len(byte_to_id) < 256:
            raise ValueError("the vocabulary has no byte fallback")
        self._trie = DoubleArrayTrie(byte_to_id | text_to_id)
        self._surfaces = pa.array([*surfaces, UNKNOWN_TEXT.encode()], pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._is_byte = np.array([piece.kind is PieceType.BYTE for piece in pieces])
        self._splits_at_spaces = not any(
            b" " in surface.lstrip(b" ") for surface in text_to_id
        )

        # float32 scores sum exactly in float64, so ties do not depend on summation order.
        scores = np.array([piece.score for piece in pieces], np.float32)
        fallback_score = (
            scores[list(text_to_id.values())].min(initial=0) - FALLBACK_PENALTY
        )
        for (byte,), idx in byte_to_id.items():
            is_continuation_byte = byte & 0xC0 == 0x80
            scores[idx] = 0 if is_continuation_byte else fallback_score
        self._scores = scores.astype(np.float64)

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Return the most probable segmentation of each word, breaking ties by the longest last piece.

        The lattice splits into independent segments at positions that no piece spans. Step ``n`` of the Viterbi
        search extends the paths that end ``n`` bytes into their segment, vectorized across all segments.
        """
        data, offsets = utf8_bytes(words)
        starts, ids = self._trie.matches(data)
        ends = starts + self._lengths.take(ids)
        in_word = ends <= np.repeat(offsets[1:], np.diff(offsets)).take(starts)
        starts = starts[in_word]
        ends = ends[in_word]
        ids = ids[in_word]

        positions = np.arange(len(data) + 1)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = positions - np.maximum.accumulate(np.where(is_boundary, positions, 0))
        steps = depths.astype(np.min_scalar_type(depths.max())).take(starts)
        order = np.argsort(steps, kind="stable")
        starts = starts.take(order)
        ends = ends.take(order)
        ids = ids.take(order)

        best_scores = np.full(len(positions), -np.inf)
        last_piece = np.zeros(len(positions), np.int32)
        for step, (lo, hi) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(steps)).tolist())
        ):
            path_scores = self._scores.take(ids[lo:hi]) + (
                best_scores.take(starts[lo:hi]) if step else 0
            )
            improved = np.flatnonzero(path_scores > best_scores.take(ends[lo:hi]))
            improved_ends = ends.take(lo + improved)
            best_scores[improved_ends], last_piece[improved_ends] = path_scores.take(
                improved
            ), ids.take(lo + improved)

        is_end = np.zeros(len(positions), bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._lengths.take(last_piece.take(cursors))
            cursors = cursors[~is_boundary.take(cursors)]
        piece_ends = np.flatnonzero(is_end)
        return list_array(
            last_piece.take(piece_ends), np.searchsorted(piece_ends, offsets, "right")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. If no piece spans words, each distinct word is segmented only once."""
        data, offsets = utf8_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = binary_array(data, word_offsets).dictionary_encode()
        chunks = slice_by_size(
            pc.binary_length(words.dictionary).to_numpy(), _LATTICE_BYTES
        )
        paths = pa.chunked_array(
            [self._best_paths(words.dictionary[chunk]) for chunk in chunks],
            pa.list_(pa.int32()),
        )
        word_pieces = paths.combine_chunks().take(words.indices)
        piece_offsets = lengths_to_offsets(word_pieces.value_lengths().to_numpy())
        return list_array(
            word_pieces.flatten(), piece_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, piece_ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._lengths)
        data, byte_offsets = utf8_bytes(
            self._surfaces.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        offsets = byte_offsets[
            lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in binary_array(data, offsets).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=piece_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def encode_and_check(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Encode the texts, check the round trip, and return the columns that :func:`encode_pieces` adds."""
        encoded = self.encode(texts)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        n_byte_pieces = np.diff(
            np.searchsorted(np.flatnonzero(self._is_byte.take(ids)), offsets)
        )
        round_trip = pc.equal(self.decode(encoded), texts.fill_null(""))
        return [
            encoded,
            n_byte_pieces,
            row_sums(self._scores.take(ids), offsets),
            round_trip,
        ]


def encode_pieces(
    documents: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Tokenize each text, adding the ``piece_ids``, ``n_byte_pieces``, ``log_score`` and ``round_trip`` columns.

    ``round_trip`` is true if decoding the ids reproduces the text; it is false only for invalid UTF-8. Null and
    empty texts have no pieces and score 0. Control strings such as ``<s>`` are treated as ordinary text, and a
    literal ``SPACE_MARKER`` is encoded as bytes. Duplicate rows are preserved, and empty input gives empty output.
    """
    schema = (
        "piece_ids array<int>, n_byte_pieces long, log_score double, round_trip boolean"
    )
    return with_text_results(
        documents, text, model.encode_and_check, schema, _SLICE_BYTES
    )


def decode_pieces(
    encoded: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode each list of piece ids into the ``text`` column.

    Space markers become spaces, except the leading one, which is dropped. Control pieces are skipped. Null and
    unknown ids decode to ``UNKNOWN_TEXT``, invalid UTF-8 bytes to U+FFFD, and a null list to null.
    """
    return encoded.withColumn(
        text, map_column(column(ids).cast("array<long>"), model.decode, "string")
    )
