"""Inverted index shards and block-max WAND search (Ding and Suel 2011) for batches of BM25 queries.

All queries traverse a shard together in document order, one block at a time. Short (*leading*) posting lists are
scored for every block. Long (*lagging*) lists are evaluated lazily, with their maximum scores used as upper bounds.

1. A document is a *pivot* for a query if its leading score plus the maxima of the lagging lists reaches the query's
   threshold, the score of its k-th best document so far.
2. A pivot is pruned if its upper bound falls below the threshold once block maxima replace the list maxima.
3. The lagging lists are advanced to the block, and exact scores computed, only for the remaining pivots.

Thresholds rise as hits are found and carry over between shards. Scores are sums of products of fixed-point values with
16 fractional bits, which doubles add without rounding, so identical documents tie exactly in any shard or order.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    Ragged,
    compress,
    decompress,
    find_in_sorted,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from holdfast.llm.words import Words

BLOCK_DOCS = 64

_FIXED_POINT_SCALE = 1 << 16
# A posting list is lagging if it covers at least this fraction of a shard's documents and is among the N longest.
_LAGGING_SHARE = 1 / 12
_LAGGING_LISTS = 1024


@dataclass(frozen=True)
class Bm25:
    """Okapi BM25 with corpus-wide statistics. Each term is weighted by its frequency in the query."""

    n_docs: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def rarity(self, doc_frequencies: np.ndarray) -> np.ndarray:
        return _to_fixed_point(
            np.log1p((self.n_docs - doc_frequencies + 0.5) / (doc_frequencies + 0.5))
        )

    def saturation(
        self, term_frequencies: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return _to_fixed_point(
            term_frequencies * (self.k1 + 1) / (term_frequencies + length_norm)
        )


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.maximum(np.rint(values * _FIXED_POINT_SCALE), 1) / _FIXED_POINT_SCALE


@dataclass(frozen=True)
class Shard:
    """Posting lists for a batch of documents, sorted by term hash. ``rows`` indexes into ``ids`` and ``lengths``."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    rows: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> Shard:
        """Build a shard, sorting documents by length so that each block has similar scores and tight upper bounds."""
        word_hashes = Words.of(docs["text"]).hashes()
        order = np.argsort(word_hashes.lengths(), kind="stable")
        terms, term_indices = np.unique(word_hashes.values, return_inverse=True)
        occurrences = np.sort(
            term_indices * len(docs)
            + np.repeat(np.argsort(order), word_hashes.lengths())
        )
        runs = run_offsets(occurrences)
        term_indices, rows = np.divmod(occurrences[runs[:-1]], len(docs))
        ids = docs["doc_id"].to_numpy()[order]
        return cls(
            ids,
            word_hashes.lengths()[order],
            terms,
            np.bincount(term_indices),
            rows,
            np.diff(runs),
        )

    @classmethod
    def from_record(cls, record: dict) -> Shard:
        return cls(
            *(
                decompress(record[field.name], field.name == "terms")
                for field in fields(cls)
            )
        )

    def to_record(self) -> dict[str, bytes]:
        return {
            field.name: compress(getattr(self, field.name), field.name == "terms")
            for field in fields(self)
        }

    def postings(self, list_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of every posting in the given lists, and the position of its list in ``list_indices``."""
        lengths = self.list_lengths[list_indices]
        return ranges(
            lengths_to_offsets(self.list_lengths)[list_indices], lengths
        ), np.repeat(np.arange(len(list_indices)), lengths)


class BlockMaxWand:
    """Tracks the top ``k`` documents per query across the shards searched. The queries are also indexed as a shard."""

    def __init__(self, queries: Shard, doc_frequencies: np.ndarray, bm25: Bm25, k: int):
        self._queries = queries
        self._bm25 = bm25
        self._k = k
        self._list_starts = lengths_to_offsets(queries.list_lengths)
        self._weights = queries.frequencies * np.repeat(
            bm25.rarity(doc_frequencies), queries.list_lengths
        )
        self._scores = np.zeros((len(queries.ids), k))
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0

    def search(self, shard: Shard) -> None:
        term_indices, list_indices = find_in_sorted(shard.terms, self._queries.terms)
        long_indices = np.flatnonzero(
            shard.list_lengths[list_indices] >= _LAGGING_SHARE * len(shard.ids)
        )
        lagging_indices = long_indices[
            np.argsort(shard.list_lengths[list_indices[long_indices]])[-_LAGGING_LISTS:]
        ]
        leading_terms = np.delete(term_indices, lagging_indices)
        leading = _PostingBlocks(
            shard, np.delete(list_indices, lagging_indices), self._bm25
        )
        lagging = _PostingBlocks(shard, list_indices[lagging_indices], self._bm25)

        weights = self._weight_matrix(term_indices[lagging_indices])
        block_maxima = lagging.maxima()
        list_bounds = weights @ block_maxima.max(axis=0)
        block_bounds = block_maxima @ weights.T
        for block, block_bound in enumerate(block_bounds):
            leading_scores = self._leading_scores(
                leading_terms, *leading.postings(block)
            )
            score_gaps = self._thresholds() - leading_scores.max(axis=1)
            pivot_queries = np.flatnonzero(list_bounds >= score_gaps)
            active_queries = pivot_queries[
                block_bound[pivot_queries] >= score_gaps[pivot_queries]
            ]
            if len(active_queries):
                scores = leading_scores[active_queries] + weights[
                    active_queries
                ] @ lagging.dense(block)
                self._offer(
                    active_queries, scores, shard.ids[block * BLOCK_DOCS :][:BLOCK_DOCS]
                )

    def results(self) -> pa.RecordBatch:
        query_indices, ranks = np.nonzero(self._scores)
        columns = [
            self._queries.ids[query_indices],
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        ]
        return pa.record_batch(columns, names=["query_id", "doc_id", "score"])

    def _thresholds(self) -> np.ndarray:
        """Return each query's minimum top-k score. Ties may win on ID; below k hits, any positive score qualifies."""
        return np.maximum(self._scores[:, -1], _FIXED_POINT_SCALE**-2)

    def _weight_matrix(self, term_indices: np.ndarray) -> np.ndarray:
        postings, column_indices = self._queries.postings(term_indices)
        weights = np.zeros((len(self._queries.ids), len(term_indices)))
        weights[self._queries.rows[postings], column_indices] = self._weights[postings]
        return weights

    def _leading_scores(
        self,
        term_indices: np.ndarray,
        list_indices: np.ndarray,
        doc_offsets: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum the leading scores by query and document. Each posting contributes to every query containing its term."""
        query_counts = self._queries.list_lengths[term_indices[list_indices]]
        query_postings = ranges(
            self._list_starts[term_indices[list_indices]], query_counts
        )
        flat_indices = self._queries.rows[query_postings] * BLOCK_DOCS + np.repeat(
            doc_offsets, query_counts
        )
        contributions = self._weights[query_postings] * np.repeat(values, query_counts)
        return np.bincount(
            flat_indices, contributions, len(self._queries.ids) * BLOCK_DOCS
        ).reshape(-1, BLOCK_DOCS)

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        self.scored_pairs += len(query_indices) * len(doc_ids)
        improved = np.flatnonzero(
            scores.max(axis=1) >= self._thresholds()[query_indices]
        )
        query_indices = query_indices[improved]
        scores = np.hstack(
            [self._scores[query_indices], scores[improved, : len(doc_ids)]]
        )
        doc_ids = np.hstack(
            [self._ids[query_indices], np.tile(doc_ids, (len(query_indices), 1))]
        )
        top_k = np.lexsort((doc_ids, -scores))[:, : self._k]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(array, top_k, 1) for array in (scores, doc_ids)
        )


class _PostingBlocks:
    """A subset of a shard's posting lists with their saturated term frequencies, partitioned by document block."""

    def __init__(self, shard: Shard, list_indices: np.ndarray, bm25: Bm25):
        postings, self._lists = shard.postings(list_indices)
        self._rows = shard.rows[postings]
        self._values = bm25.saturation(
            shard.frequencies[postings], shard.lengths[self._rows]
        )
        self._shape = -(-len(shard.ids) // BLOCK_DOCS), len(list_indices)
        block_indices = (self._rows // BLOCK_DOCS).astype(
            np.min_scalar_type(self._shape[0])
        )
        self._by_block = Ragged(
            np.argsort(block_indices, kind="stable"),
            lengths_to_offsets(np.bincount(block_indices, None, self._shape[0])),
        )

    def postings(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list index, block-relative document offset and value of each posting in a block."""
        indices = self._by_block[block]
        return (
            self._lists[indices],
            self._rows[indices] - block * BLOCK_DOCS,
            self._values[indices],
        )

    def maxima(self) -> np.ndarray:
        """Return the maximum value per block and posting list."""
        maxima = np.zeros(self._shape)
        np.maximum.at(
            maxima.ravel(),
            self._rows // BLOCK_DOCS * self._shape[1] + self._lists,
            self._values,
        )
        return maxima

    def dense(self, block: int) -> np.ndarray:
        """Return a block's values as a dense matrix indexed by posting list and document."""
        list_indices, doc_offsets, values = self.postings(block)
        matrix = np.zeros((self._shape[1], BLOCK_DOCS))
        matrix[list_indices, doc_offsets] = values
        return matrix
