import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers.normalizers import Lowercase, Sequence

from reachpoint.llm import decode_pieces, encode_pieces, piece_codec, queries
from reachpoint.llm.piece_codec import PieceCodec
from reachpoint.llm.piece_model import BPE, BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, table
from tests.support import collect_sorted_rows

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
fragments = st.sampled_from(
    [*"ab c▁-=.*\n\r\tﬁé１🦉", "the", "<s>", "<unk>", "<0x41>", "é"]
)
repeated_fragments = st.builds(
    lambda text, n: text * n, fragments, st.integers(1, 3) | st.integers(1, 70)
)
repetitive_texts = st.lists(repeated_fragments, max_size=12).map("".join)


@pytest.fixture(scope="module")
def proto():
    return Path(queries.piece_model_path()).read_bytes()


@pytest.fixture(scope="module")
def codec(proto):
    return PieceCodec(proto)


@pytest.fixture(scope="module")
def original(proto):
    return SentencePieceProcessor(model_proto=proto)


def field(field_number, value) -> bytes:
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def build_test_model(algorithm, byte_fallback=False, more=()) -> bytes:
    vocab = "▁ a b c t h e f i ab ▁a bc th the ▁the abc ▁ab fi".split()
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), *more]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -2 - (7 * n % 18) / 8 - n / 256, NORMAL) for n, text in enumerate(vocab)
    ]
    piece_protos = (
        field(1, text.encode()) + field(2, score) + field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, int(byte_fallback))
    return b"".join(field(1, piece) for piece in piece_protos) + field(2, trainer_spec)


@deterministic_settings
@given(st.lists(repetitive_texts | st.text(max_size=30), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(codec, original, texts):
    ids = codec.encode(pa.array(texts)).ids
    assert ids.to_pylist() == [original.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=9), max_size=4
    )
)
def test_decode_matches_sentencepiece(codec, original, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        original.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    ("byte_fallback", "normalizer"),
    [
        pytest.param(False, b"", id="defaults"),
        pytest.param(
            True, field(3, field(3, 0) + field(4, 0)), id="no prefix, all spaces kept"
        ),
        pytest.param(
            True,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto(),
            id="nfkc",
        ),
    ],
)
def test_model_variants_match_sentencepiece(algorithm, byte_fallback, normalizer):
    proto = build_test_model(algorithm, byte_fallback) + normalizer
    codec = PieceCodec(proto)
    reference = SentencePieceProcessor(model_proto=proto)

    @deterministic_settings
    @given(repetitive_texts)
    def assert_ids_match(text):
        assert codec.encode(pa.array([text])).ids.to_pylist() == [
            reference.encode(text)
        ]

    assert_ids_match()


@pytest.mark.parametrize(
    "proto",
    [
        b"",
        b"not a model",
        build_test_model(3),
        build_test_model(BPE, more=[("<x>", 0.0, 4)]),
    ],
)
def test_rejects_invalid_or_unsupported_models(proto):
    with pytest.raises(ValueError):
        PieceCodec(proto)


def test_parity_check_detects_tokenizer_mismatch():
    codec = PieceCodec(build_test_model(BPE))
    codec._tokenizer.normalizer = Sequence([Lowercase(), codec._tokenizer.normalizer])
    assert codec.encode(pa.array(["the cab", "the CAB", None])).parity == [
        True,
        False,
        True,
    ]


def test_word_cache_eviction_does_not_change_ids(codec, original, monkeypatch):
    monkeypatch.setattr(piece_codec, "_REMEMBERED_BYTES", 1000)
    for text in (" ".join(generate_words(seed, 30)) for seed in range(5)):
        assert codec.encode(pa.array([text])).ids.to_pylist() == [original.encode(text)]


def test_edge_case_texts_round_trip(spark, original):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(1, 60_000))]),
        *[(9, "x")] * 2,
    ]
    encoded_df = encode_pieces(documents(spark, rows), queries.piece_model_path())
    id_lists = [None if text is None else original.encode(text) for _, text in rows]
    expected = [
        (row[0], ids, True, True, len(ids or "")) for row, ids in zip(rows, id_lists)
    ]
    assert collect_sorted_rows(encoded_df) == expected
    assert (
        collect_sorted_rows(decode_pieces(encoded_df, queries.piece_model_path()))
        == rows
    )


def test_invalid_ids_decode_to_null(spark):
    rows = enumerate([None, [None], [5, -1], [32_000], [], [1, 2]])
    encoded_df = table(spark, rows, "doc_id long, ids array<int>")
    decoded_df = decode_pieces(encoded_df, queries.piece_model_path())
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        None,
        None,
        None,
        None,
        "",
        "",
    ]


def test_query_matches_sentencepiece_on_corpus(spark, corpus, original):
    texts = corpus.sql("SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    result_df = queries.sentencepiece_ids(spark, corpus.folder).drop("n_pieces")
    assert collect_sorted_rows(result_df) == [
        (id_, original.encode(text), True, True) for id_, text in texts
    ]


def test_empty_table(spark):
    path = queries.piece_model_path()
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()
