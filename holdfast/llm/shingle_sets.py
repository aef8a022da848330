"""Texts as sets of word shingles, reduced to what can matter when their Jaccard similarity is compared."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct, xxhash64

from holdfast.llm.arrays import Ragged, find_in_sorted, splitmix64
from holdfast.llm.shared_keys import shared_keys
from holdfast.llm.tasks import max_words_in_memory
from holdfast.llm.words import Words, shingles

# The copies of a set outside the heaviest this many hold less than one part in this many of all shingles.
_MAX_HOT_SETS = 100_000
# Copies that fill less than this share of a bucket are not worth telling the tasks about.
_SKEW_SHARE_THRESHOLD = 0.01


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if they share at least ``percent`` of all their distinct runs of ``shingle_words``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"A shingle needs a word, and the percentage must be from 1 to 100: {self}"
            )

    def sets_of(self, words: Ragged) -> Ragged:
        """The shingle set of each row of word hashes. A row shorter than a shingle is one shingle."""
        return shingles(words, self.shingle_words, whole_if_shorter=True).as_sets()

    def is_reached(self, overlap, size, other_size):
        """Whether sets of these sizes with this many common shingles are similar. Works on arrays and on columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def set_ids(sets: Ragged) -> np.ndarray:
    """A 64-bit fingerprint of each set. Copies of a text share it, and are one set from then on."""
    return splitmix64(sets.sums())


def comparable_sets(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Each distinct set among the ``texts`` that has enough shingles in common with others to be similar to any.

    ``members`` has a row for each text: its ``doc_id``, and the ``set_id``, ``size`` and any other columns of its set.
    Those columns are returned with ``shared``, the shingles that other sets have too, rarest first in one global
    order, and ``holders``, how many sets have each. A set's own shingles are in no intersection, so its size stands
    for them.
    """
    sizes = members.drop("doc_id").distinct()
    by_set = shared_shingles(texts, members, similarity).groupBy(
        col("owner").alias("set_id")
    )
    gathered = by_set.agg(collect_list(struct("holders", "key")).alias("common")).join(
        sizes, "set_id"
    )
    enough = gathered.where(
        100 * F.size("common").cast("long") >= similarity.percent * col("size")
    )
    ordered = enough.withColumn("common", sort_array("common"))
    return ordered.select(
        *sizes.columns,
        col("common.key").alias("shared"),
        col("common.holders").alias("holders"),
    )


def shared_shingles(
    texts: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """The ``shared_keys`` of the distinct sets.

    All copies of a text would send the same entries to the same buckets. So a much copied set is listed by just one
    of its documents, and any other once per chunk.
    """
    most_copied = texts.sparkSession.sparkContext.broadcast(_find_hot_sets(members))

    def keys_of(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = similarity.sets_of(Words.of(chunk["text"]).hashes())
        ids, (copied_ids, listing_tags) = set_ids(sets), most_copied.value
        copies, places = find_in_sorted(copied_ids, ids)
        rows = np.delete(
            np.arange(len(ids)),
            copies[chunk["tag"].to_numpy()[copies] != listing_tags[places]],
        )
        distinct_ids, firsts = np.unique(ids[rows], return_index=True)
        listed = sets.take(rows[firsts])
        return listed.values, np.repeat(distinct_ids, listed.lengths())

    return shared_keys(texts.select(_doc_tag().alias("tag"), "text"), keys_of)


def _find_hot_sets(members: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted ids of the sets whose copies weigh most, and the tag of the document that lists each."""
    surplus = (F.sum("size") - F.max("size")).alias("surplus")
    sets = members.groupBy("set_id").agg(surplus, F.min(_doc_tag()).alias("tag"))
    heavy = sets.where(
        col("surplus")
        > _SKEW_SHARE_THRESHOLD * max_words_in_memory(members.sparkSession)
    )
    top = (
        heavy.orderBy(desc("surplus"), "set_id")
        .limit(_MAX_HOT_SETS)
        .toArrow()
        .sort_by("set_id")
    )
    return top["set_id"].to_numpy(), top["tag"].to_numpy()


def _doc_tag() -> Column:
    """Stands for ``doc_id``, and is never null."""
    return xxhash64("doc_id")
