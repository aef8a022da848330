import math
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from holdfast.llm import word_cache
from holdfast.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_bins,
    pack_pieces,
)
from holdfast.llm.words import Words
from tests.builders import create_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_vocabulary_path,
)


def count_max_pairs(lengths: list[int], capacity: int) -> int:
    if not lengths:
        return 0
    first, *rest = lengths
    candidates = (i for i, length in enumerate(rest) if first + length <= capacity)
    return max(
        [
            count_max_pairs(rest, capacity),
            *(
                1 + count_max_pairs(rest[:i] + rest[i + 1 :], capacity)
                for i in candidates
            ),
        ]
    )


@settings(deadline=None)
@given(st.lists(st.integers(11, 30), max_size=8))
def test_large_items_use_minimum_number_of_bins(lengths):
    assert len(pack_bins(sorted(lengths), 30)) == len(lengths) - count_max_pairs(
        lengths, 30
    )


def test_small_items_use_best_fit_placement():
    lengths = [1, 2, 5, 9, 12, 13, 21, 28]
    bins = [[lengths[item] for item in items] for items in pack_bins(lengths, 30)]
    assert bins == [[28, 2], [21, 9], [13, 12, 5], [1]]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, vocabulary):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary))
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>here a\uffffb ΟΔΟΣ",
        *("a " * n for n in (62, 63, 64)),
        generate_text(1, 9000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        pieces = np.split(token_ids, range(64, len(token_ids), 64))
        expected += [
            (doc_id, i, 64 * i, len(piece), piece.tobytes())
            for i, piece in enumerate(pieces)
        ]
    docs_df = documents(spark, rows).withColumn("length", lit("mine"))
    assert collect_sorted_rows(
        split_into_pieces(docs_df, get_vocabulary_path(vocabulary), 1, capacity=64)
    ) == sort_rows(expected)


def test_word_cache_encodes_correctly_after_overflow(monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOTS", 64)
    monkeypatch.setattr(word_cache, "_STORED_IDS", 1500)
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    cache = word_cache.WordCache(tokenizer.to_str(), threads=1)
    for text in (generate_text(seed, 300) for seed in range(12)):
        words = Words.of(pa.array([text]))
        token_ids = cache.encode_words(
            words.texts.values, words.starts, words.ends - words.starts
        )
        assert token_ids.values.tolist() == tokenizer.encode(text).ids


def test_sequences_are_contiguous_nearly_full_and_contain_each_piece_once(spark):
    rows = [
        (n // 2, 1 + n * n % 67 + n % 11 * 3, bytes([n % 251])) for n in range(1200)
    ] * 2
    packed_df = pack_pieces(
        create_df(spark, "doc_id long, length long, ids binary", *rows),
        capacity=100,
        pool_size=800,
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length", "ids") == sort_rows(rows)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, group in groupby(
        packed_df.orderBy("sequence_id", "offset").collect(),
        lambda row: row.sequence_id,
    ):
        doc_ids, lengths, token_ids, _, offsets = map(list, zip(*group))
        assert offsets == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 100
        assert sequences[sequence_id] == (
            sequence_id,
            doc_ids,
            lengths,
            b"".join(token_ids),
        )
    assert len(sequences) <= 1.03 * math.ceil(sum(row[1] for row in rows) / 100)


def test_packing_assigns_null_offsets_to_invalid_pieces_and_handles_column_collisions(
    spark,
):
    pieces_df = create_df(
        spark,
        "length long, _row string, offset string",
        *((n, "mine", "old") for n in (None, 0, 11, 10))
    )
    expected = [
        (None, "mine", None),
        (0, "mine", None),
        (11, "mine", None),
        (10, "mine", 0),
    ]
    assert collect_sorted_rows(
        pack_pieces(pieces_df, capacity=10), "length", "_row", "offset"
    ) == sort_rows(expected)
    assert pack_pieces(pieces_df.limit(0)).collect() == []
