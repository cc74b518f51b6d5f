from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallygate.llm import piece_model, queries, sentence_pieces
from tallygate.llm.piece_model import SPACE, PieceModel
from tallygate.llm.viterbi import StreamingViterbi
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows

FRAGMENTS = [*" \nabc=0é😀", "     ", "the", "in", "tion", "--", "<s>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@pytest.fixture(scope="module")
def bpe_model(tokenizer_dir) -> bytes:
    return Path(tokenizer_dir, queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def unigram_model() -> bytes:
    """Build a serialized unigram model with a synthetic vocabulary and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    ngrams = [
        "".join(letters)
        for n in (2, 3, 4)
        for letters in product(f"abc{SPACE}", repeat=n)
    ]
    vocab = [*f"abc{SPACE}", *rng.sample(ngrams, 120)]
    pieces = [
        encode_piece(text, -rng.randint(64, 999) / 64, piece_model.NORMAL)
        for text in vocab
    ]
    return encode_piece("<unk>", 0, piece_model.UNKNOWN) + b"".join(pieces)


@pytest.mark.parametrize("kind", ["bpe_model", "unigram_model"])
def test_encode_and_decode_match_sentencepiece(request, kind):
    model = request.getfixturevalue(kind)
    codec = sentence_pieces.Codec(model)
    reference = SentencePieceProcessor(model_proto=model)

    @settings(deadline=None, max_examples=400, database=None)
    @given(TEXTS | st.text("abc ", max_size=200) | st.text("ab", min_size=70))
    def check(text):
        ids = codec.encode(pa.array([text]))
        assert ids.to_pylist() == [reference.encode(text)]
        assert codec.decode(ids).to_pylist() == [
            reference.decode(reference.encode(text))
        ]

    check()


@pytest.mark.parametrize("kind", ["bpe_model", "unigram_model"])
def test_batch_encoding_matches_sentencepiece_when_step_cache_overflows(request, kind):
    model = request.getfixturevalue(kind)
    codec = sentence_pieces.Codec(model, remembered_steps=50)
    reference = SentencePieceProcessor(model_proto=model)
    for seed in range(4):
        unspaced_text = generate_text(seed, 200).replace(" ", "")
        texts = [
            "",
            generate_text(seed, 200),
            "é ",
            "  é",
            "漢字",
            "",
            f"a {unspaced_text} b",
            "─▂▁",
            " ",
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_streaming_viterbi_has_bounded_lookahead_on_text_without_spaces(bpe_model):
    text, chars_read, chars_emitted, max_lookahead = (
        generate_text(1, 3000).replace(" ", ""),
        0,
        0,
        0,
    )

    def iter_characters():
        nonlocal chars_read
        for character in text:
            chars_read += 1
            yield character

    for piece in StreamingViterbi(PieceModel.parse(bpe_model)).pieces(
        iter_characters()
    ):
        max_lookahead = max(max_lookahead, chars_read - chars_emitted)
        chars_emitted += len(piece)
    assert chars_emitted == len(text) and max_lookahead <= 32


@pytest.mark.parametrize("data", ["usual_data", "odd_corpus", "empty_corpus"])
def test_encode_documents_matches_sentencepiece_and_round_trips(
    spark, request, tokenizer_dir, data
):
    data_dir = request.getfixturevalue(data)
    model_file = f"{tokenizer_dir}/{queries.PIECE_MODEL}"
    rows = [
        (doc_id, text or "") for doc_id, text in read_table_rows(data_dir, "documents")
    ]
    reference = SentencePieceProcessor(model_file)
    encoded_df = queries.encode_documents(spark, data_dir)
    assert_same_rows(
        encoded_df, [(doc_id, reference.encode(text), True) for doc_id, text in rows]
    )
    assert_same_rows(sentence_pieces.decode(encoded_df, model_file), rows)


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(bpe_model):
    codec = sentence_pieces.Codec(bpe_model)
    list_type = pa.list_(pa.int32())
    ids = pa.array([None, [], [1, 264, None, 2], [3 + 0xFF]], list_type)
    assert codec.decode(ids).to_pylist() == ["", "", "a", "\N{REPLACEMENT CHARACTER}"]
    with pytest.raises(IndexError):
        codec.decode(pa.array([[32_000]], list_type))
