"""Deduplicate paragraphs and passages across documents using MinHash LSH banding.

1. Compute band keys for each long paragraph, tuned so that pairs at the similarity threshold almost always collide.
2. Join the colliding paragraphs and verify their exact Jaccard similarity.
3. Group verified pairs into connected components. Keep each in its earliest document and remove it from all others.

These steps alone would miss a passage embedded in a longer paragraph, because the paragraphs as a whole are dissimilar.
Every sliding window of the minimum passage length is therefore also keyed by its MinHash, and colliding windows are
verified to match word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, collect_list, lit, when

from holdfast.llm.arrays import (
    Ragged,
    find_in_sorted,
    lengths_to_offsets,
    ranges,
    run_offsets,
    gather_slices,
)
from holdfast.llm.expressions import unique_column_name, with_struct_fields
from holdfast.llm.minhash import Banding, window_minhashes
from holdfast.llm.set_join import SetJoin
from holdfast.llm.shared_keys import shared_keys
from holdfast.llm.shingle_sets import Similarity, comparable_sets, set_ids
from holdfast.llm.tasks import select_id_and_text, map_texts, make_text_udf
from holdfast.llm.words import Words, shingles
from holdfast.operators.skew import lookup_join, with_group_aggregates
from holdfast.sources.workspace import Workspace, materialize

_PARAGRAPH_SCHEMA = "doc_id long, set_id long, size long, keys array<long>, text string"
_REMOVAL_TYPE = "struct<text: string, removed_words: long, removed_spans: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: Similarity = Similarity(),
    recall: float = 0.999,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``, ignoring ASCII case.

    This removes each line of at least ``min_words`` words that is a direct or transitive near-duplicate of a line in
    such a document, and each exact match of that many consecutive words, even across line breaks. ``recall`` is the
    probability of detecting a pair exactly at the threshold. Shorter duplicates and those within a document are kept.

    All rows and other columns are preserved. ``removed_words`` and ``removed_spans`` (code point offsets into the
    original text, end exclusive) are added or replaced. Whitespace around a span is kept. Null or empty texts and rows
    with a null id are left unchanged. Rows that share an id are treated as one document.
    """
    finder = _RepeatFinder(
        min_words, similarity, Banding.tuned(similarity.percent / 100, recall)
    )
    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.store(
            _find_candidates(workspace, select_id_and_text(docs).dropna(), finder),
            "suspects",
        )
        paragraphs = workspace.store(
            _find_duplicate_paragraphs(workspace, candidates, finder),
            "later_paragraphs",
        )
        windows = (
            shared_keys(candidates, finder.colliding_windows)
            .where(~col("is_first"))
            .select("owner", "key")
        )
        duplicates = materialize(
            _keys_by_document(paragraphs.union(windows)), "repeats"
        )
    return _remove_repeats(docs, duplicates, finder)


def _keys_by_document(keys: DataFrame) -> DataFrame:
    return keys.groupBy(col("owner").alias("doc_id")).agg(
        collect_list("key").alias("keys")
    )


def _find_candidates(
    workspace: Workspace, texts: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Return the documents that share a MinHash key with another document, along with the colliding ``keys``."""
    return texts.join(
        workspace.store(
            _keys_by_document(shared_keys(texts, finder.minhash_keys)), "collisions"
        ),
        "doc_id",
    )


def _find_duplicate_paragraphs(
    workspace: Workspace, candidates: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Return the document id and set id of each paragraph whose component first occurs in an earlier document."""
    paragraphs = workspace.store(
        map_texts(candidates, finder.colliding_paragraphs, _PARAGRAPH_SCHEMA),
        "paragraphs",
    )
    sets = comparable_sets(paragraphs, paragraphs.drop("text"), finder.similarity).drop(
        "holders"
    )
    max_overlaps = array_repeat(F.size("shared").cast("long"), F.size("keys"))
    sets = workspace.store(
        sets.withColumns({"rooms": max_overlaps, "needed": lit(1)}), "sets"
    )
    roots = SetJoin(workspace, sets, finder.similarity).roots()
    with_roots = lookup_join(
        paragraphs.select("doc_id", "set_id"), roots, ["set_id"], "doc_id"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "set_id"))
    duplicates = with_group_aggregates(
        with_roots, ["root"], "doc_id", first=F.min("doc_id")
    ).where("doc_id > first")
    return duplicates.select(col("doc_id").alias("owner"), col("set_id").alias("key"))


def _remove_repeats(
    docs: DataFrame, duplicates: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Remove the duplicate passages. Only the affected texts are sent to the Python UDF."""
    owner_column = unique_column_name(docs, "_owner")
    keys_column = unique_column_name(docs, "_keys")
    joined = docs.join(
        duplicates.toDF(owner_column, keys_column),
        col("doc_id") == col(owner_column),
        "left",
    )
    affected_text = when(col(keys_column).isNotNull(), col("text"))
    result = make_text_udf(docs.sparkSession, finder.remove, _REMOVAL_TYPE)(
        affected_text, keys_column
    )
    text = when(result["removed_words"] > 0, result["text"]).otherwise(col("text"))
    return with_struct_fields(joined, result.withField("text", text)).drop(
        owner_column, keys_column
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side deduplication steps. Passages are identified by hash to avoid shuffling their offsets."""

    min_words: int
    similarity: Similarity
    banding: Banding

    def minhash_keys(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        hashes = words.hashes()
        rows, word_offsets, lengths = self._paragraphs(words)
        bands = self.banding.keys(
            shingles(
                gather_slices(hashes.values, word_offsets, lengths),
                self.similarity.shingle_words,
            )
        )
        windows = window_minhashes(hashes, self.min_words).as_sets()
        owners = [
            np.repeat(doc_ids[rows], bands.lengths()),
            np.repeat(doc_ids, windows.lengths()),
        ]
        return np.concatenate([bands.values, windows.values]), np.concatenate(owners)

    def colliding_paragraphs(self, candidates: pa.RecordBatch) -> dict:
        words = Words.of(candidates["text"])
        rows, word_offsets, lengths = self._paragraphs(words)
        sets = self.similarity.sets_of(
            gather_slices(words.hashes().values, word_offsets, lengths)
        )
        bands = self.banding.keys(sets)
        bands = bands.where(_is_in_any_list(bands.values, candidates["keys"]))
        matches = np.flatnonzero(bands.lengths())
        starts = words.starts[word_offsets[matches]]
        ends = words.ends[word_offsets[matches] + lengths[matches] - 1]
        return {
            "doc_id": candidates["doc_id"].take(rows[matches]),
            "set_id": set_ids(sets)[matches],
            "size": sets.lengths()[matches],
            "keys": bands.take(matches).to_arrow(),
            "text": gather_slices(words.texts.values, starts, ends - starts)
            .to_bytes()
            .cast(pa.string()),
        }

    def colliding_windows(
        self, candidates: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = Words.of(candidates["text"]).hashes()
        minhashes = window_minhashes(hashes, self.min_words).values
        runs = run_offsets(minhashes)
        has_collision = np.repeat(
            _is_in_any_list(minhashes[runs[:-1]], candidates["keys"]), np.diff(runs)
        )
        windows = shingles(hashes, self.min_words).where(has_collision).as_sets()
        return windows.values, np.repeat(
            candidates["doc_id"].to_numpy(), windows.lengths()
        )

    def remove(self, texts: pa.Array, keys: pa.Array) -> pa.Array:
        words = Words.of(texts)
        duplicate_keys = Ragged.from_arrow(keys)
        hashes = words.hashes()
        rows, word_offsets, lengths = self._paragraphs(words)
        paragraph_ids = set_ids(
            self.similarity.sets_of(gather_slices(hashes.values, word_offsets, lengths))
        )
        windows = shingles(hashes, self.min_words)
        # Salt each key with its row number so that it only matches within its own document.
        salted_keys = np.sort(duplicate_keys.values + duplicate_keys.row_numbers())
        paragraph_matches = find_in_sorted(salted_keys, paragraph_ids + rows)[0]
        window_starts = ranges(words.offsets[:-1], windows.lengths())[
            find_in_sorted(salted_keys, windows.values + windows.row_numbers())[0]
        ]
        starts = np.concatenate([word_offsets[paragraph_matches], window_starts])
        ends = np.concatenate(
            [
                word_offsets[paragraph_matches] + lengths[paragraph_matches],
                window_starts + self.min_words,
            ]
        )
        return _remove_words(
            Words.of(texts, fold_case=False),
            _coverage_mask(starts, ends, len(words.starts)),
        )

    def _paragraphs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, starting word offset and word count of each line with at least ``min_words`` words."""
        offsets = words.line_offsets()
        long_lines = np.flatnonzero(np.diff(offsets) >= self.min_words)
        starts = offsets[long_lines]
        return (
            np.searchsorted(words.offsets, starts, side="right") - 1,
            starts,
            offsets[long_lines + 1] - starts,
        )


def _is_in_any_list(values: np.ndarray, key_lists: pa.Array) -> np.ndarray:
    """Return a mask of the ``values`` that occur in any of ``key_lists``.

    A colliding key collides for every document that contains it, so the lists can be combined across a chunk.
    """
    mask = np.zeros(len(values), bool)
    mask[find_in_sorted(np.sort(Ragged.from_arrow(key_lists).values), values)[0]] = True
    return mask


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Remove the flagged words. Each run within a text is one span, from its first word's start to its last word's end."""
    removed = Ragged(np.arange(len(is_removed)), words.offsets).where(is_removed)
    rows = removed.row_numbers()
    runs = run_offsets(removed.values + rows - np.arange(len(rows)))
    first, last = runs[:-1], runs[1:] - 1
    starts = words.starts[removed.values[first]]
    ends = words.ends[removed.values[last]]
    rows = rows[first]

    texts = words.texts
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[ranges(starts, ends - starts)] = keep_mask[
        texts.offsets[1:][texts.lengths() > 0] - 1
    ] = False
    continuation_offsets = np.flatnonzero(texts.values & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_char_offsets(texts.offsets[rows])
    spans = pa.StructArray.from_arrays(
        [to_char_offsets(starts) - text_starts, to_char_offsets(ends) - text_starts],
        ["start", "end"],
    )
    columns = {
        "text": texts.where(keep_mask).to_bytes().cast(pa.string()),
        "removed_words": removed.lengths(),
        "removed_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), spans
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
