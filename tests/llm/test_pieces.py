import os
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedhouse.llm.double_array import DoubleArrayTrie
from feedhouse.llm.jobs import PIECE_MODEL_FILE, encode_documents, load_piece_model
from feedhouse.llm.pieces import (
    SPACE_MARKER,
    PieceType,
    Piece,
    PieceModel,
    decode_pieces,
    encode_pieces,
    read_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=PieceType.BYTE) for byte in range(256)]

fast_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)


@pytest.fixture(scope="module")
def pieces() -> list[Piece]:
    return read_pieces(str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)))


def serialize_unigram_model(pieces: list[Piece]) -> bytes:
    """The pieces as a serialised Unigram model with byte fallback and without normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    type_codes = {
        PieceType.TEXT: 1,
        PieceType.UNKNOWN: 2,
        PieceType.CONTROL: 3,
        PieceType.BYTE: 6,
    }
    entries = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, type_codes[kind])
        for text, score, kind in pieces
    ]
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normalizer_spec = encode_field(1, b"identity") + b"\x20\x00"
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@fast_settings
@given(
    st.sets(st.text("ab\0é", min_size=1, max_size=4), max_size=20),
    st.text("ab\0éc", max_size=20),
)
def test_trie_finds_all_occurrences(keys, text):
    keys, data = [key.encode() for key in keys], text.encode()
    matches = DoubleArrayTrie({key: value for value, key in enumerate(keys)}).matches(
        np.frombuffer(data, np.uint8)
    )
    expected = [
        (i, value)
        for i in range(len(data))
        for value, key in enumerate(keys)
        if data.startswith(key, i)
    ]
    assert sorted(zip(*matches, strict=True)) == expected


@fast_settings
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=4),
        st.integers(-9, -1),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.text("abéß ", max_size=12), min_size=1, max_size=3),
)
def test_encoder_finds_highest_scoring_segmentation(scores, texts):
    @cache
    def best_score(suffix: str) -> float:
        if not suffix:
            return 0
        candidates = [
            score + best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        return max([*candidates, min(scores.values()) - 10 + best_score(suffix[1:])])

    model = PieceModel([*BYTE_PIECES, *(Piece(*entry) for entry in scores.items())])
    _, _, log_scores, round_trips = model.encode_and_check(pa.array(texts))
    assert list(log_scores) == [
        best_score(text and f" {text}".replace(" ", SPACE_MARKER)) for text in texts
    ]
    assert all(round_trips.to_pylist())


def test_encode_and_decode_match_sentencepiece(pieces):
    reference = SentencePieceProcessor(model_proto=serialize_unigram_model(pieces))
    model = load_piece_model()
    texts = [prose(seed, 30) for seed in range(60)] + [
        "Hello wörld\n😀𐍈 梦",
        "<s>x</s>",
        "tab\tand  two spaces",
    ]
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == reference.encode(texts, num_threads=1)
    assert (
        model.decode(encoded).to_pylist()
        == reference.decode(encoded.to_pylist())
        == texts
    )


def test_read_pieces_converts_merge_ranks_to_log_probs_and_preserves_unigram_scores(
    pieces, tmp_path
):
    assert sum(
        np.exp(piece.score) for piece in pieces if piece.kind is PieceType.TEXT
    ) == pytest.approx(1)
    unigram_pieces = [
        Piece("<unk>", kind=PieceType.UNKNOWN),
        *BYTE_PIECES,
        Piece("a", -1.5),
        Piece("b", -0.25),
    ]
    (tmp_path / "own.model").write_bytes(serialize_unigram_model(unigram_pieces))
    assert read_pieces(str(tmp_path / "own.model")) == unigram_pieces


def test_tie_break_prefers_longer_last_piece():
    model = PieceModel(
        [Piece(SPACE_MARKER, -1), Piece("a", -1), Piece("aa", -1), *BYTE_PIECES]
    )
    assert model.encode(pa.array(["aaa"])).to_pylist() == [[0, 1, 2]]


def test_rejects_vocabulary_with_missing_byte_piece():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel([Piece("a", -1), *BYTE_PIECES[1:]])


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", prose(1, 60_000), "梦𐍈" * 50_000]
    model = load_piece_model()
    df = with_conflicting_columns(
        documents(spark, ((None, text) for text in texts)), "piece_ids", "round_trip"
    )
    encoded_df = encode_pieces(df, model)
    assert get_executed_plan(encoded_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(encoded_df)

    actual = decode_pieces(encoded_df, model, text="decoded").collect()
    assert [row.decoded for row in actual] == [text or "" for text in texts]
    assert all(
        row.round_trip is True and row["a.b"] == row["row"] == "mine" for row in actual
    )
    assert (actual[0].piece_ids, actual[0].log_score, actual[-1].n_byte_pieces) == (
        [],
        0,
        200_000,
    )
    assert encode_pieces(df.limit(0), model).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark):
    special_pieces = [
        Piece("<unk>", kind=PieceType.UNKNOWN),
        Piece("<s>", kind=PieceType.CONTROL),
    ]
    model = PieceModel([*special_pieces, Piece(f"{SPACE_MARKER}a"), *BYTE_PIECES])
    id_lists = [
        None,
        [],
        [1, 2, 2],
        [2, 0, None, -5, 10**12, 2],
        [3 + 0xC3],
        [3 + 0xC3, 3 + 0xA9],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame([(ids,) for ids in id_lists], "piece_ids array<long>"),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "a a",
        "a ⁇  ⁇  ⁇  ⁇  a",
        "\ufffd",
        "é",
    ]


def test_all_generated_documents_round_trip(spark, small_dir):
    actual = encode_documents(spark, small_dir).collect()
    assert len(actual) == 200 and all(
        row.round_trip and row.n_pieces == len(row.piece_ids) > 0 for row in actual
    )
