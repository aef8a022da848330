"""NumPy utilities for vectorized operations on ragged arrays and for serializing them as binary values."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard

ArrowColumn = pa.Array | pa.ChunkedArray

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the number of values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_in_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_values``, and their indices in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, values)
    found = (
        np.flatnonzero(sorted_values.take(positions, mode="clip") == values)
        if len(sorted_values)
        else positions[:0]
    )
    return found, positions[found]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes, several times faster than ``np.argsort``.

    NumPy's ``sort`` is much faster than its ``argsort``, so each index is packed into the low bits of its hash. Only
    hashes that differ solely in those bits end up out of order, and a stable sort of nearly sorted values is cheap.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    order = argsort_hashes(hashes)
    codes = np.empty(len(hashes), np.int64)
    runs = Ragged(sorted_hashes := hashes[order], run_offsets(sorted_hashes))
    codes[order] = runs.row_numbers()
    return sorted_hashes[runs.offsets[:-1]], codes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects all output bits."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: list[list[int]], dtype: type) -> Ragged:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, column: ArrowColumn) -> Ragged:
        """Convert an Arrow list column. Null lists become empty rows."""
        column = _combine_chunks(column)
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, column: ArrowColumn, dtype: type = np.uint8) -> Ragged:
        """View each binary or string value as a row of ``dtype`` values. Nulls become empty rows."""
        blobs = _combine_chunks(column.cast(pa.large_binary())).fill_null(b"")
        _, offset_buffer, data = blobs.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            blobs.offset : blobs.offset + len(blobs) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_varints(cls, column: ArrowColumn) -> Ragged:
        """Decode a binary column produced by ``to_varints``."""
        encoded = cls.from_bytes(column)
        last_indices = np.flatnonzero(encoded.values < 0x80)
        sizes = np.diff(last_indices, prepend=-1).astype(np.uint8)
        payload = encoded.values & 0x7F
        starts = last_indices + 1 - sizes
        decoded = np.zeros(len(last_indices), np.int64)
        for i in range(sizes.max(initial=0)):
            decoded |= (payload[i:].take(starts, mode="clip") * (i < sizes)).astype(
                np.int64
            ) << 7 * i
        return cls(decoded, np.searchsorted(last_indices, encoded.offsets))

    def to_varints(self) -> pa.Array:
        """Varint-encode each row of 64-bit integers as a binary value, so that small integers take less space."""
        values = self.values.view(np.uint64)
        sizes = 1 + np.searchsorted(_VARINT_LIMITS, values, side="right")
        byte_matrix = np.empty((len(values), sizes.max(initial=0)), np.uint8)
        for i in range(byte_matrix.shape[1]):
            byte_matrix[:, i] = (values >> 7 * i).astype(np.uint8) | 0x80
        encoded = Ragged(
            byte_matrix[np.arange(byte_matrix.shape[1]) < sizes[:, None]],
            lengths_to_offsets(sizes),
        )
        encoded.values[encoded.offsets[1:] - 1] &= 0x7F
        return encoded.merge_rows(self.offsets).to_bytes()

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self) -> np.ndarray:
        """Return the sum of each row's integers, wrapping on 64-bit overflow."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def steps(self) -> Ragged:
        """Delta-encode each row, keeping its first value unchanged."""
        deltas = np.diff(self.values, prepend=0)
        row_starts = self.offsets[:-1][self.lengths() > 0]
        deltas[row_starts] = self.values[row_starts]
        return Ragged(deltas, self.offsets)

    def running_sums(self) -> Ragged:
        """Return the cumulative sums within each row. This is the inverse of ``steps``."""
        sums = lengths_to_offsets(self.values)
        return Ragged(
            sums[1:] - np.repeat(sums[self.offsets[:-1]], self.lengths()), self.offsets
        )

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets[row_indices]
        return gather_slices(
            self.values, starts, self.offsets[row_indices + 1] - starts
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def merge_rows(self, offsets: np.ndarray) -> Ragged:
        """Concatenate the rows between each pair of consecutive offsets into one row."""
        return Ragged(self.values, self.offsets[offsets])

    def as_sets(self) -> Ragged:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    return Ragged(values[ranges(starts, lengths)], lengths_to_offsets(lengths))


def compress(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress integers with Zstandard, byte-shuffling first so that small values or deltas compress well."""
    int64_values = np.ascontiguousarray(
        np.diff(values, prepend=0) if ascending else values, "<i8"
    )
    return zstandard.compress(int64_values.view(np.uint8).reshape(-1, 8).T.copy(), 1)


def decompress(blob: bytes, ascending: bool = False) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1)
    values = np.stack(byte_planes, axis=1).view("<i8").ravel()
    return np.cumsum(values) if ascending else values


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
