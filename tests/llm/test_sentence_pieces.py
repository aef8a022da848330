import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from holdfast.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from holdfast.llm.sentence_pieces import PieceCodec, SentencePieces
from tests.builders import create_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_vocabulary_path,
)


def message(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_small_model(
    algorithm: int,
    byte_fallback: bool,
    normalizer: bytes = b"",
    symbols: tuple[str, ...] = (),
) -> bytes:
    """Build a serialized model with a synthetic vocabulary and scores chosen to avoid ties."""
    texts = ["▁", "a", "b", "c", "f", "i", "▁a", "ab", "bc", "abc", "▁ab", "ca", "fi"]
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(symbol, 0, USER_DEFINED) for symbol in symbols]
    pieces += [(f"<0x{value:02X}>", 0, BYTE) for value in range(256 * byte_fallback)]
    pieces += [
        (text, -((2 + 5 * i % 13) ** 0.51), NORMAL) for i, text in enumerate(texts)
    ]
    piece_protos = (
        message(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    trainer_spec = bytes([0x18, algorithm, 0x98, 0x02, byte_fallback])
    return (
        b"".join(message(1, piece) for piece in piece_protos)
        + message(2, trainer_spec)
        + normalizer
    )


def build_nfkc_normalizer() -> bytes:
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_model_proto()


MODELS = {
    "published BPE": lambda: Path(
        get_vocabulary_path("piece_bpe_32k.model")
    ).read_bytes(),
    "unigram with bytes": lambda: build_small_model(UNIGRAM, True),
    "unigram with unknowns": lambda: build_small_model(UNIGRAM, False),
    "unigram with a character map": lambda: build_small_model(
        UNIGRAM, True, build_nfkc_normalizer()
    ),
    "BPE without a prefix": lambda: build_small_model(
        BPE, False, message(3, bytes([0x18, 0, 0x20, 0]))
    ),
}


@pytest.fixture(scope="module", params=MODELS)
def both_libraries(request):
    model_proto = MODELS[request.param]()
    return PieceCodec(model_proto, threads=2, verify=False), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"abc  \n\téﬁＡ語\U0001f9ea", "<s>", "<0x41>", " " * 7])
        ).map("".join)
    )
)
def test_codec_matches_sentencepiece_without_verification(both_libraries, texts):
    codec, processor = both_libraries
    ids = codec.encode(pa.array(texts, pa.string())).field("ids")
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        processor.decode(row) or "" for row in ids.to_pylist()
    ]


def test_verification_flags_and_corrects_id_mismatch():
    model_proto = build_small_model(BPE, True, symbols=("[ab]",))
    texts = ["abc", "c[ab]c"]
    encoded = PieceCodec(model_proto, threads=1, verify=True).encode(pa.array(texts))
    assert encoded.field("has_parity").to_pylist() == [True, False]
    assert encoded.field("ids").to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)


def test_verification_flags_round_trip_failures():
    encoded = PieceCodec(
        build_small_model(UNIGRAM, False), threads=1, verify=True
    ).encode(pa.array(["a b", "a  b", "z"]))
    assert encoded.field("round_trips").to_pylist() == [True, False, False]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"not a model",
        build_small_model(UNIGRAM, True)[:-2],
        build_small_model(3, False),
    ],
)
def test_parse_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_documents_round_trip_and_edge_case_ids_decode(spark):
    model_file = get_vocabulary_path("piece_bpe_32k.model")
    tokenizer = SentencePieces(spark, model_file)
    processor = SentencePieceProcessor(model_file=model_file)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 120_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, rows).withColumns(
        {"ids": lit("old"), "_fields": lit("mine")}
    )
    result = collect_sorted_rows(
        tokenizer.decode(tokenizer.encode(docs)),
        "doc_id",
        "text",
        "ids",
        "has_parity",
        "_fields",
    )
    assert result == sort_rows(
        (doc_id, text or "", processor.encode(text or ""), True, "mine")
        for doc_id, text in rows
    )
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).collect() == []

    word_id, invalid_byte_id = processor.piece_to_id(["▁word", "<0xFF>"])
    edge_case_df = create_df(
        spark,
        "ids array<int>",
        [None],
        [[1, word_id, word_id, 2]],
        [[invalid_byte_id]],
        [[None, -1, 32_000]],
    ).coalesce(1)
    assert [row.text for row in tokenizer.decode(edge_case_df).collect()] == [
        "",
        "word word",
        "\ufffd",
        " ⁇ " * 3,
    ]
