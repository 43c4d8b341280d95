"""Parity tests for the reimplemented tokenizer against the sentencepiece library."""

import dataclasses
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewscope.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from reviewscope.llm.pieces import Encoder, decode_pieces, encode_pieces
from reviewscope.llm.queries import load_piece_model
from tests.comparing import get_executed_plan
from tests.llm import made_up

TEXTS = st.lists(
    st.lists(
        st.sampled_from([*"abc  \n▁é語👍", " " * 15, "the", "<s>", "<0x41>"])
        | st.text(max_size=2)
    ).map("".join),
    min_size=1,
)


def encode_protobuf(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Serialize fields as a protobuf message. Supports only small integers, floats and short byte strings."""
    encoded = b""
    for field_number, value in fields:
        wire_type = {int: 0, bytes: 2, float: 5}[type(value)]
        tag = 8 * field_number + wire_type
        encoded += bytes([tag] if tag < 128 else [tag % 128 + 128, tag // 128])
        if wire_type == 2:
            encoded += bytes([len(value)]) + value
        else:
            encoded += struct.pack("<f" if wire_type == 5 else "B", value)
    return encoded


def make_piece_model(
    algorithm: int,
    byte_fallback: int = 1,
    add_dummy_prefix: int = 1,
    remove_extra_whitespaces: int = 1,
    kind: int = NORMAL,
) -> PieceModel:
    """Build a small SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (piece, -rng.uniform(1, 9), kind)
        for piece in [*"▁abcthe<>0x41", "▁a", "ab", "bc", "abc", "th", "the", "▁the"]
    ]
    entries = [
        (1, encode_protobuf((1, piece.encode()), (2, score), (3, piece_type)))
        for piece, score, piece_type in pieces
    ]
    return PieceModel.parse(
        encode_protobuf(
            *entries,
            (2, encode_protobuf((3, algorithm), (35, byte_fallback))),
            (3, encode_protobuf((3, add_dummy_prefix), (4, remove_extra_whitespaces))),
        )
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_piece_model()


@pytest.fixture(
    scope="module",
    params=[None, (UNIGRAM,), (UNIGRAM, 0), (UNIGRAM, 1, 0, 0), (BPE, 0, 1, 0)],
    ids=[
        "public",
        "unigram",
        "unigram without bytes",
        "unigram without prefix",
        "small bpe",
    ],
)
def rebuilt(request, model):
    piece_model = make_piece_model(*request.param) if request.param else model
    return Encoder(piece_model), sentencepiece.SentencePieceProcessor(
        model_proto=piece_model.proto
    )


@settings(deadline=None, derandomize=True, max_examples=150)
@given(texts=TEXTS)
def test_token_ids_match_sentencepiece_on_full_texts(rebuilt, texts):
    encoder, reference = rebuilt
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        {"ids": reference.encode(text), "parity": True} for text in texts
    ]


def test_edge_case_rows_round_trip(spark, model):
    docs = made_up.add_conflicting_columns(
        made_up.make_df(spark, made_up.make_edge_case_rows())
    ).selectExpr("*", "0 AS ids")
    result = decode_pieces(encode_pieces(docs, model), model, into="decoded")
    rows = result.collect()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    assert len(rows) == docs.count() and "Exchange" not in get_executed_plan(result)
    for row in rows:
        assert (row.decoded, row.ids, row.n_tokens, row.parity) == (
            row.text or "",
            reference.encode(row.text or ""),
            len(row.ids),
            True,
        )
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).count() == 0


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model):
    rng = random.Random(0)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    id_sequences = [
        [],
        [1, 2],
        [1, 272, 2],
        [0, 272],
        [3 + 0xFF, 272],
        *([rng.randrange(259, 32_000) for _ in range(9)] for _ in range(50)),
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 10**6]]], "ids array<int>"
    )
    assert [row.text for row in decode_pieces(ids_df, model).collect()] == [
        *reference.decode(id_sequences),
        None,
        " ⁇ " * 3,
    ]


def test_parity_check_detects_mismatch_with_model_file(spark, model):
    reversed_merges = dataclasses.replace(model, scores=model.scores[::-1])
    docs = made_up.make_df(
        spark, made_up.make_rows(["a", "a misunderstanding about internationalisation"])
    )
    assert [row.parity for row in encode_pieces(docs, reversed_merges).collect()] == [
        True,
        False,
    ]
    assert encode_pieces(docs, model, verify=False).first().parity is None


def test_rejects_invalid_files_and_unsupported_models():
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(b'{"version": "1.0"}')
    with pytest.raises(ValueError, match="user-defined"):
        make_piece_model(BPE, kind=4)
