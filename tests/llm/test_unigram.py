"""Test the unigram encoder against SentencePiece and brute force, and check encode/decode round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from foldwright.llm import unigram
from foldwright.llm.double_array import DoubleArrayTrie
from foldwright.llm.jobs import PIECE_MODEL, get_tokenizer_path
from foldwright.operators.frames import create_local_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_edge_case_rows,
)

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@pytest.fixture(scope="module")
def model():
    return unigram.PieceModel.load(get_tokenizer_path(PIECE_MODEL))


def unigram_model_bytes(scores):
    """Serialise a unigram model with the given synthetic scores, byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    pieces += [(piece, score, NORMAL) for piece, score in scores.items()]
    encoded_pieces = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(encode_field(1, piece) for piece in encoded_pieces)
        + encode_field(2, byte_fallback)
        + encode_field(3, preserve_whitespace)
    )


@given(
    st.sets(st.text("a\0ÿ", max_size=4).map(str.encode)),
    st.text("a\0ÿ", max_size=20).map(str.encode),
)
def test_trie_finds_every_key(keys, text):
    key_ids = {key: i for i, key in enumerate(keys)}
    positions = np.arange(len(text))
    actual = DoubleArrayTrie.build(key_ids).matches(
        np.frombuffer(text, np.uint8), positions, np.full(len(text), len(text))
    )
    expected_spans = [
        (start, end)
        for end in range(len(text) + 1)
        for start in range(end)
        if text[start:end] in keys
    ]
    assert set(zip(*actual)) == {
        (start, end, key_ids[text[start:end]]) for start, end in expected_spans
    }


@pytest.mark.parametrize("across_words", [[], ["a▁b", "b▁"]])
def test_token_ids_match_sentencepiece(tmp_path, across_words):
    rng = random.Random(1)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
        for _ in range(80)
    }
    pieces = sorted({*pieces, "▁", "▁▁", "a", "b", "ñb", *across_words})
    path = tmp_path / "unigram.model"
    path.write_bytes(
        unigram_model_bytes({piece: -rng.randint(64, 640) / 64 for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aabbé  ñ\n🙂", k=rng.randint(1, 60))) for _ in range(500)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    encode = unigram.PieceModel.load(str(path)).encode
    for _ in ("fresh words", "remembered words"):
        assert encode(pa.array([f" {text}" for text in texts])).to_pylist() == expected


def test_segmentation_has_optimal_score(model):
    scores = {
        piece: score
        for piece, score in zip(model.spellings.to_pylist()[:-1], model.scores)
        if score
    }
    for text in (f" {generate_text(i, 6)} international".encode() for i in range(30)):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert model.scores[
            model.encode(pa.array([text]))[0].as_py()
        ].sum() == pytest.approx(best_scores[-1])


def test_encode_decode_round_trip(spark, model):
    rows = with_edge_case_rows(
        [
            "  two spaces ",
            "a ▁marker",
            "<s> <0x41>",
            "\U0010fffd",
            generate_text("long", 30_000),
        ]
    )
    decoded_df = unigram.decode(
        unigram.encode(documents(spark, rows), model), model, into="restored"
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    for row in collect_and_check_passthrough(decoded_df, rows):
        assert (
            row.restored
            == (row.text or "")
            == (reference_tokenizer.decode(row.ids) or "")
        )
    assert (
        unigram.decode(unigram.encode(documents(spark, []), model), model).count() == 0
    )


def test_decodes_null_control_and_invalid_ids(spark, model):
    rows = [(None,), ([1, 2],), ([None, -5, 10**6],), ([int(model.byte_ids[0xC3])],)]
    texts = [
        row.text
        for row in unigram.decode(
            create_local_table(spark, rows, "ids array<int>"), model
        ).collect()
    ]
    assert texts == ["", "", (unigram.UNKNOWN_TEXT * 3)[1:], "�"]
