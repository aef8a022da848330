"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    ArrowColumn,
    Ragged,
    splitmix64,
    lengths_to_offsets,
    ranges,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. ``offsets`` delimits the words of each text."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn, fold_case: bool = True) -> Words:
        """Split texts on ASCII whitespace, lower-casing A to Z if ``fold_case`` is set. A null text has no words."""
        column = pc.ascii_lower(column) if fold_case else column
        # Terminate each text with a newline so that no word or line spans two texts.
        join_args = pa.scalar("", column.type), pa.scalar("\n", column.type)
        texts = Ragged.from_bytes(pc.binary_join_element_wise(column, *join_args))
        in_word = (texts.values != 0x20) & (texts.values - 0x09 > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return one row of word hashes per text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends - self.starts),
            self.offsets,
        )

    def line_offsets(self) -> np.ndarray:
        """Return the offsets that delimit the words of each line, across all texts."""
        return np.searchsorted(
            self.starts, np.append(0, np.flatnonzero(self.texts.values == 0x0A))
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.append(data, np.zeros(8, np.uint8))
    chunks = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + splitmix64(remaining)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_spans], tail_counts) + tail_offsets,
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets,
    )
    hashes[long_spans] = splitmix64(
        hashes[long_spans] + Ragged(tail_hashes, lengths_to_offsets(tail_counts)).sums()
    )
    return hashes


def shingles(word_hashes: Ragged, width: int, whole_if_shorter: bool = False) -> Ragged:
    """Hash every shingle of ``width`` consecutive words in each row.

    A shorter row yields no shingles, unless it is non-empty and ``whole_if_shorter`` is set: then it yields one.
    """
    lengths = word_hashes.lengths()
    counts = np.maximum(lengths - width + 1, (lengths > 0) & whole_if_shorter)
    starts = ranges(word_hashes.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, width), counts)
    # Polynomial rolling hash: subtract prefix sums, then divide out the power of the base at the shingle's start.
    prefix_sums = lengths_to_offsets(
        word_hashes.values * _powers(_BASE, len(word_hashes.values))
    )
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(word_hashes.values)
    )[starts]
    return Ragged(splitmix64(hashes), lengths_to_offsets(counts))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)
