"""Pack tokenized documents into training sequences with little padding, splitting only those longer than a sequence."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from holdfast.llm.arrays import Ragged, lengths_to_offsets, ranges
from holdfast.llm.expressions import unique_column_name
from holdfast.llm.tasks import select_id_and_text, map_texts, ship_package
from holdfast.llm.word_cache import WordCache
from holdfast.llm.words import Words
from holdfast.sources.workspace import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WHITE_SPACE_PROBE = " One two,  three\tfour\n\n5 6.\r\n\x0b\x0cé 's "


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (the token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields only ``end_id``. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    cache = docs.sparkSession.sparkContext.broadcast(
        WordCache(tokenizer_json, threads=1)
    )
    split_batch = partial(
        _tokenize_and_split,
        cache,
        _ignores_white_space(Tokenizer.from_str(tokenizer_json)),
        end_id,
        capacity,
    )
    return map_texts(select_id_and_text(docs), split_batch, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, pool_size: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing columns with those names.

    A sequence fits at most two pieces longer than a third of the capacity, so those are paired first by greedy
    matching. The rest are packed with best-fit decreasing. For parallelism, pieces are hash-partitioned into pools of
    about ``pool_size``; each pool adds about one partially filled sequence.

    Both columns are null if ``length`` is null or not between 1 and ``capacity``. Ties in length follow input order.
    """
    ship_package(pieces.sparkSession)
    row_id_col = unique_column_name(pieces, "_row")
    with_row_ids = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized = materialize(with_row_ids, "pieces")
    n_pools = max(1, math.ceil(materialized.count() / pool_size))
    assignments = (
        materialized.where(col("length").between(1, capacity))
        .select(col(row_id_col).alias("row"), col("length").cast("long"))
        .repartition(n_pools, pmod(xxhash64("row"), lit(n_pools)))
        .groupBy(pmod(xxhash64("row"), lit(n_pools)))
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            "row long, sequence_id long, offset long",
        )
    )
    return materialized.join(
        assignments.withColumnRenamed("row", row_id_col).hint("shuffle_hash"),
        row_id_col,
        "left",
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids`` in offset order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin. ``lengths`` must be in ascending order."""
    first_large = bisect.bisect_right(lengths, capacity // 3)
    bins = _pair_large_items(lengths, list(range(first_large, len(lengths))), capacity)
    free_space_index = _FreeSpaceIndex()
    for items in bins:
        free_space_index.add(capacity - sum(lengths[item] for item in items), items)
    for item in reversed(range(first_large)):
        free_space, items = free_space_index.take_tightest(lengths[item]) or (
            capacity,
            [],
        )
        if not items:
            bins.append(items)
        items.append(item)
        free_space_index.add(free_space - lengths[item], items)
    return bins


def _pair_large_items(
    lengths: list[int], unmatched: list[int], capacity: int
) -> list[list[int]]:
    """Greedily pair the longest remaining item with the longest one that fits, which maximizes the number of pairs."""
    bins = []
    while unmatched:
        longest = unmatched.pop()
        n_candidates = bisect.bisect_right(
            unmatched, capacity - lengths[longest], key=lengths.__getitem__
        )
        bins.append(
            [longest, unmatched.pop(n_candidates - 1)] if n_candidates else [longest]
        )
    return bins


class _FreeSpaceIndex:
    """Bins indexed by remaining capacity, for best-fit lookups."""

    def __init__(self):
        self._sizes: list[int] = []
        self._bins: dict[int, list[list[int]]] = defaultdict(list)

    def add(self, free_space: int, items: list[int]) -> None:
        if not self._bins[free_space]:
            bisect.insort(self._sizes, free_space)
        self._bins[free_space].append(items)

    def take_tightest(self, length: int) -> tuple[int, list[int]] | None:
        index = bisect.bisect_left(self._sizes, length)
        if index == len(self._sizes):
            return None
        free_space = self._sizes[index]
        if len(self._bins[free_space]) == 1:
            del self._sizes[index]
        return free_space, self._bins[free_space].pop()


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool into sequences. A sequence's id is its first piece's row id, so pools need no coordination."""
    pool = pool.sort_by([("length", "ascending"), ("row", "descending")])
    bins = Ragged.from_lists(pack_bins(pool["length"].to_pylist(), capacity), np.int64)
    row_ids = pool["row"].to_numpy()[bins.values]
    offsets = lengths_to_offsets(pool["length"].to_numpy()[bins.values])[:-1]
    bin_starts = np.repeat(bins.offsets[:-1], bins.lengths())
    return pa.table(
        {
            "row": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether encoding a sample text word by word gives the same token ids as encoding it whole."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return encode(_WHITE_SPACE_PROBE) == [
        token for word in _WHITE_SPACE_PROBE.split() for token in encode(word)
    ]


def _tokenize_and_split(
    cache: Broadcast, by_word: bool, end_id: int, capacity: int, docs: pa.RecordBatch
) -> dict:
    if by_word:
        words = Words.of(docs["text"], fold_case=False)
        token_ids = cache.value.encode_words(
            words.texts.values, words.starts, words.ends - words.starts
        )
        token_ids = token_ids.merge_rows(words.offsets)
    else:
        token_ids = cache.value.encode_texts(docs["text"].fill_null("").to_pylist())
    doc_lengths = token_ids.lengths() + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    piece_indices = ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    terminated_ids = np.insert(token_ids.values, token_ids.offsets[1:], end_id).astype(
        "<u4"
    )
    return {
        "doc_id": docs["doc_id"].take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids": Ragged(terminated_ids, lengths_to_offsets(piece_lengths)).to_bytes(),
    }
