"""Similarity self-join of shingle sets that verifies exact Jaccard similarity without materializing candidate pairs.

The caller controls candidate generation by adding these columns to the output of ``comparable_sets``:

- ``keys``: the join keys, either prefix shingles or MinHash bands;
- ``rooms``: for each key, an upper bound on the overlap of any pair that matches on it;
- ``needed``: the minimum number of matching keys. A pair uses the lower of its two values.

The most central set for a key is its *leader*, and all sets whose keys share a leader form its *neighbourhood*, so
every candidate pair shares a neighbourhood. Neighbourhoods are hash-partitioned into *tiles* that fit in memory, and
each tile is joined within one task. A skewed neighbourhood, such as a million near-duplicates, is split into partitions
with the leader replicated to each. Sets connected to the leader in that pass are not compared with each other again;
only the unmatched sets still need to be compared across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import Ragged, ranges
from holdfast.llm.components import find_component_roots
from holdfast.llm.shingle_sets import Similarity
from holdfast.llm.tasks import max_words_in_memory
from holdfast.operators.skew import lookup_join, with_group_aggregates
from holdfast.sources.workspace import Workspace

# Fixed memory overhead per set in a tile, measured in shingles.
_SET_OVERHEAD = 64


class SetJoin:
    """Self-join of the materialized ``sets``. Results must be read before ``workspace`` is closed."""

    def __init__(self, workspace: Workspace, sets: DataFrame, similarity: Similarity):
        self._work = workspace
        self._sets = sets
        self._similarity = similarity
        # Partitions are assigned to tiles by hash, so leave headroom for several per tile.
        self._part_load = max(1, max_words_in_memory(sets.sparkSession) // 4)
        self._members = workspace.store(self._neighbourhoods(), "neighbourhoods")
        total_load, max_partitions = self._members.agg(
            F.sum("load"), F.max("parts")
        ).first()
        self._tiles = math.ceil((total_load or 1) / self._part_load)
        self._is_crowded = (max_partitions or 1) > 1

    def roots(self) -> DataFrame:
        """Return each non-root ``set_id`` with its ``root``, the minimum id in its connected component."""
        roots = find_component_roots(
            self._work,
            self._connect(self._within_parts().withColumn("label", col("set_id"))),
        )
        if self._is_crowded:
            skewed = self._work.store(
                _with_component_labels(self._members.where("parts > 1"), roots),
                "crowded",
            )
            tiles = self._across_parts(skewed, skewed.where("label != leader_label"))
            roots = find_component_roots(self._work, roots.union(self._connect(tiles)))
        return roots.withColumnRenamed("node", "set_id")

    def links(self) -> DataFrame:
        """Return the distinct verified pairs (``set_id`` < ``other_id``) with their ``jaccard`` similarity."""
        skewed = self._members.where("parts > 1").withColumn("label", col("set_id"))
        tiles = self._within_parts().union(
            self._across_parts(skewed, skewed).drop("label")
        )
        return self._join(
            tiles, _Tile.links, "set_id long, other_id long, jaccard double"
        ).distinct()

    def _neighbourhoods(self) -> DataFrame:
        """Return ``leader``, ``set_id``, the set's ``load`` and the neighbourhood's partition count, ``parts``."""
        postings = self._sets.select(
            "set_id",
            "size",
            (size("shared") + _SET_OVERHEAD).alias("load"),
            (1 - size("shared") / col("size")).alias("own_share"),
            arrays_zip("keys", "rooms").alias("postings"),
        ).select(
            "set_id",
            "size",
            "load",
            "own_share",
            inline("postings").alias("key", "room"),
        )
        leader = F.min(struct("own_share", "set_id"))["set_id"]
        with_leaders = with_group_aggregates(
            postings, ["key"], "set_id", leader=leader, least_size=F.min("size")
        )
        is_candidate = self._similarity.is_reached(
            col("room"), col("size"), col("least_size")
        )
        members = with_leaders.where(
            is_candidate & (col("set_id") != col("leader"))
        ).select("leader", "set_id", "load")
        return with_group_aggregates(
            members.distinct(), ["leader"], "set_id", parts=self._parts()
        )

    def _parts(self) -> Column:
        return ceil(F.sum("load") / self._part_load)

    def _within_parts(self) -> DataFrame:
        tile = pmod(
            xxhash64("leader", _hash_partition_id("parts")), lit(self._tiles)
        ).alias("tile")
        return self._members.select(
            tile, explode(array("set_id", "leader")).alias("set_id")
        )

    def _across_parts(self, members: DataFrame, unmatched: DataFrame) -> DataFrame:
        """Build one tile per pair of ``unmatched`` and ``members`` partitions within each neighbourhood."""
        partition_counts = unmatched.groupBy("leader").agg(
            self._parts().alias("stray_parts")
        )

        def assign_tiles(
            df: DataFrame, unmatched_partition: Column, member_partition: Column
        ) -> DataFrame:
            joined = lookup_join(df, partition_counts, ["leader"], "set_id").where(
                col("stray_parts").isNotNull()
            )
            partitioned = joined.withColumn(
                "stray_part", unmatched_partition
            ).withColumn("part", member_partition)
            return partitioned.select(
                xxhash64("leader", "stray_part", "part").alias("tile"),
                "set_id",
                "label",
            )

        unmatched_tiles = assign_tiles(
            unmatched,
            _hash_partition_id("stray_parts"),
            _explode_partition_ids("parts"),
        )
        return unmatched_tiles.union(
            assign_tiles(
                members,
                _explode_partition_ids("stray_parts"),
                _hash_partition_id("parts"),
            )
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return self._join(tiles, _Tile.spanning_links, "node long, root long")

    def _join(
        self, tiles: DataFrame, join_tile: Callable[[_Tile], pa.Table], schema: str
    ) -> DataFrame:
        similarity = self._similarity
        sets = self._sets.select("set_id", "size", "shared", "keys", "rooms", "needed")
        tiled_sets = tiles.distinct().join(sets, "set_id")
        return tiled_sets.groupBy("tile").applyInArrow(
            lambda table: join_tile(_Tile(table, similarity)), schema
        )


def _hash_partition_id(count_column: str) -> Column:
    return pmod(xxhash64("set_id"), col(count_column))


def _explode_partition_ids(count_column: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_column) - 1))


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the current connected component labels of each set and its leader."""
    labelled = members.join(roots.toDF("set_id", "label"), "set_id", "left")
    labelled = lookup_join(
        labelled, roots.toDF("leader", "leader_label"), ["leader"], "set_id"
    )
    return labelled.withColumns(
        {
            "label": coalesce("label", "set_id"),
            "leader_label": coalesce("leader_label", "leader"),
        }
    )


class _Tile:
    """In-memory sets with an inverted index on their keys. Each set probes for matches among the preceding sets."""

    def __init__(self, table: pa.Table, similarity: Similarity):
        self._rows, self._similarity = table, similarity
        self._sizes = table["size"].to_numpy()
        self._needed = table["needed"].to_numpy()
        shared = Ragged.from_arrow(table["shared"])
        unique_shingles, shingle_ids = np.unique(shared.values, return_inverse=True)
        self._shingles = Ragged(shingle_ids, shared.offsets)
        self._marks = np.zeros(len(unique_shingles), bool)

        keys = Ragged.from_arrow(table["keys"])
        self._rooms = Ragged.from_arrow(table["rooms"])
        order = np.argsort(keys.values, kind="stable")
        self._listed_sets, self._listed_rooms = (
            keys.row_numbers()[order],
            self._rooms.values[order],
        )
        self._list_starts = Ragged(
            np.searchsorted(keys.values[order], keys.values), keys.offsets
        )
        self._listed_before = Ragged(
            np.argsort(order) - self._list_starts.values, keys.offsets
        )

    def spanning_links(self) -> pa.Table:
        """Return a spanning forest over the labels, skipping verification for sets that are already connected."""
        labels = self._rows["label"].to_numpy()
        roots = labels.copy()
        for probe in np.flatnonzero(self._listed_before.sums()):
            candidates = self._candidates(probe)
            batch_size = 4
            while len(candidates := candidates[roots[candidates] != roots[probe]]):
                for match in self._verified(probe, candidates[:batch_size])[0]:
                    new_root, old_root = sorted((roots[probe], roots[match]))
                    if new_root != old_root:
                        roots[roots == old_root] = new_root
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
        return pa.table({"node": labels, "root": roots}).filter(labels != roots)

    def links(self) -> pa.Table:
        verified = [
            self._verified(probe, self._candidates(probe))
            for probe in range(len(self._rows))
        ]
        probes = np.repeat(
            np.arange(len(verified)), [len(matches) for matches, _ in verified]
        )
        matches, overlaps = map(np.concatenate, zip(*verified))
        min_ids, max_ids = np.sort(
            self._rows["set_id"].to_numpy()[[probes, matches]], axis=0
        )
        jaccard = overlaps / (self._sizes[probes] + self._sizes[matches] - overlaps)
        return pa.table({"set_id": min_ids, "other_id": max_ids, "jaccard": jaccard})

    def _candidates(self, probe: int) -> np.ndarray:
        counts = self._listed_before[probe]
        posting_indices = ranges(self._list_starts[probe], counts)
        candidates = self._listed_sets[posting_indices]
        max_overlap = np.minimum(
            self._listed_rooms[posting_indices], np.repeat(self._rooms[probe], counts)
        )
        match_counts = np.bincount(
            candidates[
                self._similarity.is_reached(
                    max_overlap, self._sizes[probe], self._sizes[candidates]
                )
            ]
        )
        return np.flatnonzero(
            match_counts
            >= np.minimum(self._needed[probe], self._needed[: len(match_counts)])
        )

    def _verified(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the similarity threshold, and their shingle overlap with ``probe``."""
        candidate_shingles = self._shingles.take(candidates)
        self._marks[self._shingles[probe]] = True
        overlaps = Ragged(
            self._marks[candidate_shingles.values], candidate_shingles.offsets
        ).sums()
        self._marks[self._shingles[probe]] = False
        is_similar = self._similarity.is_reached(
            overlaps, self._sizes[probe], self._sizes[candidates]
        )
        return candidates[is_similar], overlaps[is_similar]
