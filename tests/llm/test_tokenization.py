"""Tests for tokenizer parity with ``sentencepiece`` on full texts and encode/decode round trips."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from dewline.llm import queries
from dewline.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from dewline.llm.tokenization import Codec, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.rows import make_df, collect_records, values

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "a",
    "b",
    "the",
    "é",
    "😀",
    "ā",
    "<s>",
    "<0x41>",
    "7",
]


@pytest.fixture(scope="module")
def content():
    return Path(queries.default_piece_model()).read_bytes()


@pytest.fixture(scope="module")
def original(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    return Codec(content)


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Serialize a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def make_synthetic_model(
    algorithm: int, byte_fallback: bool, normalizer: bytes, *extra_pieces: str
) -> bytes:
    """Build a serialized SentencePiece model with a synthetic vocabulary and random scores."""
    rng = random.Random(4)
    vocab = [
        "▁",
        *"abthe<>s0x417",
        "▁a",
        "ab",
        "ba",
        "th",
        "he",
        "the",
        "▁the",
        "▁ab",
        *extra_pieces,
    ]
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in vocab]
    serialized_pieces = (
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, int(byte_fallback))
    return b"".join(serialized_pieces) + field(2, trainer_spec) + field(3, normalizer)


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, medium_data, original
):
    texts = [doc["text"] for doc in read_table_rows(medium_data, "documents")]
    records = collect_records(queries.encoded_documents(spark, medium_data), "doc_id")
    assert [row["token_ids"] for row in records] == original.encode(texts)
    assert all(
        r["parity"] and r["round_trip"] and r["n_tokens"] == len(r["token_ids"])
        for r in records
    )


def test_edge_case_long_and_duplicate_rows_round_trip(original):
    texts = [*EDGE_CASE_TEXTS, prose(1, 300_000), " lead", "trail ", " "]
    docs_df = with_clashing_columns(make_documents(*texts))
    model_path = queries.default_piece_model()
    decoded_df = decode(
        encode(docs_df.union(docs_df), model_path, verify=True), model_path
    )
    expected = [
        (text or "", original.encode(text or ""), True)
        for text in texts
        for _ in range(2)
    ]
    assert values(decoded_df, "text", "token_ids", "parity", by="doc_id") == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(codec, original, texts):
    encoded = codec.encode(pa.array(texts, pa.string()), verify=True)
    assert encoded["token_ids"].to_pylist() == original.encode(texts, num_threads=1)
    assert encoded["parity"].all()
    assert encoded["round_trip"].to_pylist() == ["▁" not in text for text in texts]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("fallback", [False, True])
@pytest.mark.parametrize(
    ("normalizer", "more"),
    [(b"", ()), (field(4, 0), ()), (field(3, 0), ()), (field(4, 0), ("a▁", "a▁a"))],
    ids=["squeezing", "verbatim", "no dummy prefix", "pieces across words"],
)
def test_encoding_matches_sentencepiece_across_model_configs(
    algorithm, fallback, normalizer, more
):
    model = make_synthetic_model(algorithm, fallback, normalizer, *more)
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(500)]
    token_ids = Codec(model).encode(pa.array(texts), verify=False)["token_ids"]
    assert token_ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        texts
    )


def test_applies_normalizer_character_map():
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    model = make_synthetic_model(
        UNIGRAM, True, rules + field(3, 1) + field(4, 1) + field(5, 1)
    )
    texts = ["ｔｈｅ\tab 　 ⑦", "\n", "a \x01 b"]
    token_ids = Codec(model).encode(pa.array(texts), verify=False)["token_ids"]
    assert token_ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(
        texts
    )


def test_reports_parity_mismatch_only_for_affected_texts(content):
    codec = Codec(content)
    codec._tokenizer.add_tokens(["cabbage"])
    encoded = codec.encode(pa.array(["one word", "one cabbage more", ""]), verify=True)
    assert encoded["parity"].tolist() == [True, False, True]


def test_decode_handles_null_special_and_invalid_token_ids(original):
    hello_ids = original.encode("Hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**6],
        [original.piece_to_id("<0xFF>")],
    ]
    tokens_df = make_df(
        {"doc_id": "bigint", "token_ids": "array<bigint>"}, list(enumerate(sequences))
    )
    actual = values(
        decode(tokens_df, queries.default_piece_model()), "text", by="doc_id"
    )
    assert actual == ["", "", "Hello", "Hello" + "<unk>" * 3, "�"]


def test_parse_raises_on_corrupt_or_unsupported_models(content):
    user_defined = field(1, field(1, b"<mask>") + field(3, 4))
    for model in (content[:1001], b"{}", b"", content + user_defined):
        with pytest.raises(ValueError):
            PieceModel.parse(model)
