"""MinHash locality-sensitive hashing (LSH) keys for matching similar paragraphs and identical passages."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import Ragged, splitmix64, gather_slices
from holdfast.llm.words import shingles


@dataclass(frozen=True)
class Banding:
    """Splits a MinHash signature into ``bands`` of ``rows`` values. Sets collide if all values in any band match."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.999, max_hashes: int = 80
    ) -> Banding:
        """Choose the most rows per band that still reach ``recall`` at ``similarity``, to minimize false positives."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if similarity == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> Ragged:
        """Return one LSH key per band for each row of hashes. Rows must be non-empty."""
        # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
        values = sets.values.astype(np.uint32)
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.stack(
            [
                np.minimum.reduceat(values * factor, sets.offsets[:-1])
                for factor in multipliers
            ],
            axis=1,
        )
        keys = splitmix64(np.arange(1, self.bands + 1))
        for row in np.split(signatures, self.rows, axis=1):
            keys = splitmix64(keys + row)
        return Ragged(keys.ravel(), self.bands * np.arange(len(sets) + 1))


def window_minhashes(words: Ragged, width: int) -> Ragged:
    """Return one MinHash value per sliding window of ``width`` words, using shingles of half that width.

    Identical windows always have the same value, so one band of one row gives no false negatives. Adjacent windows
    usually share a value too, which leaves about four distinct values per ``width`` words.
    """
    hashes = shingles(words, width - width // 2)
    minima = hashes.values
    span = 1
    shingles_per_window = width // 2 + 1
    while span < shingles_per_window:
        step = min(span, shingles_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return gather_slices(
        minima, hashes.offsets[:-1], np.maximum(words.lengths() - width + 1, 0)
    )
