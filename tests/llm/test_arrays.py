"""Test the operators' low-level array utilities against pure-Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import (
    Ragged,
    compress,
    decompress,
    argsort_hashes,
    splitmix64,
    factorize_hashes,
)
from holdfast.llm.minhash import Banding, window_minhashes
from holdfast.llm.tasks import iter_chunks
from holdfast.llm.words import Words, shingles
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aAbé\x00 \n\t\xa0", max_size=60), max_size=6)
ROWS = st.lists(st.lists(st.integers(0, 3), max_size=20), max_size=5)
without_deadline = settings(deadline=None)


def assert_one_to_one(hashes, values):
    pairs = set(zip(hashes.tolist(), values, strict=True))
    assert (
        len(pairs)
        == len({hash_code for hash_code, _ in pairs})
        == len({value for _, value in pairs})
    )


def hash_rows(rows):
    ragged = Ragged.from_lists(rows, np.int64)
    return Ragged(splitmix64(ragged.values + 1), ragged.offsets)


@without_deadline
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_word_hashes_match_iff_words_are_equal(texts, dtype):
    hashes = Words.of(pa.array(["cut off", *texts], dtype).slice(1)).hashes()
    assert hashes.lengths().tolist() == [len(split_words(text)) for text in texts]
    assert_one_to_one(
        hashes.values, [word for text in texts for word in split_words(text)]
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * length for length in range(1, 41)
    ]
    assert_one_to_one(Words.of(pa.array([" ".join(words)])).hashes().values, words)


@without_deadline
@given(ROWS, st.integers(1, 6))
def test_shingle_hashes_match_iff_shingles_are_equal(rows, width):
    ngrams = [
        tuple(row[i : i + width])
        for row in rows
        for i in range(max(len(row) - width + 1, bool(row)))
    ]
    assert_one_to_one(
        shingles(hash_rows(rows), width, whole_if_shorter=True).values, ngrams
    )


@without_deadline
@given(ROWS, st.integers(1, 9))
def test_window_minhash_is_minimum_shingle_hash(rows, width):
    windows = hash_rows(
        [row[i : i + width] for row in rows for i in range(len(row) - width + 1)]
    )
    hashes = shingles(windows, width - width // 2)
    assert window_minhashes(hash_rows(rows), width).values.tolist() == [
        hashes[row].min() for row in range(len(hashes))
    ]


@without_deadline
@given(ROWS)
def test_ragged_rows_round_trip_through_arrow_and_convert_to_sets(rows):
    ragged = Ragged.from_bytes(Ragged.from_lists(rows, np.int64).to_bytes(), np.int64)
    assert Ragged.from_arrow(ragged.to_arrow()).as_sets().to_arrow().to_pylist() == [
        sorted(set(row)) for row in rows
    ]


@without_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.booleans())
def test_compression_round_trips(numbers, ascending):
    assert (
        decompress(compress(np.array(numbers, np.int64), ascending), ascending).tolist()
        == numbers
    )


@without_deadline
@given(
    st.lists(
        st.lists(
            st.integers(-(2**63), 2**63 - 1)
            | st.sampled_from([127, 128, 2**56 - 1, 2**56])
        )
    )
)
def test_delta_varint_encoding_round_trips_across_reordered_chunks(rows):
    encoded = Ragged.from_lists(rows, np.int64).steps().to_varints()
    reordered = pa.chunked_array([encoded[1:], encoded[:1]])
    assert (
        Ragged.from_varints(reordered).running_sums().to_arrow().to_pylist()
        == rows[1:] + rows[:1]
    )


@without_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-4, 4)))
def test_argsort_and_factorize_handle_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.int64)
    assert argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    distinct, codes = factorize_hashes(hashes)
    assert (distinct.tolist(), distinct[codes].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_varint_uses_one_byte_per_seven_bits():
    encoded = Ragged.from_lists([[0, 127], [], [300]], np.int64).to_varints()
    assert encoded.to_pylist() == [b"\x00\x7f", b"", b"\xac\x02"]


@without_deadline
@given(st.lists(TEXTS, max_size=4))
def test_chunks_preserve_rows_in_order_and_respect_size_limits(batches):
    chunks = iter_chunks(
        (pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches),
        50,
        4,
    )
    chunks = [chunk["text"].to_pylist() for chunk in chunks]
    assert sum(chunks, []) == sum(batches, [])
    assert all(
        0 < len(chunk) <= 4 and len("".join(filter(None, chunk[:-1])).encode()) < 50
        for chunk in chunks
    )


def test_tuned_banding_meets_target_recall_with_few_false_positives():
    banding = Banding.tuned(0.75, recall=0.999)
    assert (
        banding.recall(0.75)
        >= 0.999
        > Banding(banding.bands - 1, banding.rows).recall(0.75)
    )

    def estimate_collision_rate(num_shared: int, num_unique: int) -> float:
        pool = splitmix64(np.arange(20_000 * (num_shared + 2 * num_unique))).reshape(
            20_000, -1
        )
        offsets = (num_shared + num_unique) * np.arange(20_001)
        left, right = (
            banding.keys(Ragged(part.ravel(), offsets)).values
            for part in (pool[:, num_unique:], pool[:, :-num_unique])
        )
        return (left == right).reshape(20_000, -1).any(axis=1).mean()

    assert estimate_collision_rate(60, 10) > 0.998
    assert estimate_collision_rate(10, 45) < 0.005
    with pytest.raises(ValueError):
        Banding.tuned(0.01)
