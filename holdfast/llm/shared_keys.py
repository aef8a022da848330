"""Find hash keys with more than one owner at scale, such as shingles shared between documents.

Most keys have a single owner, so shuffling one row per key would mostly move data that is then dropped. Instead, keys
are packed into one binary row per input chunk and bucket, with enough buckets that each one fits in memory.

A first pass detects frequent keys. These are already known to be shared and need not be co-located, so they are
partitioned by owner rather than by key. This avoids skew when, say, a passage appears in a third of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from holdfast.llm.arrays import Ragged, find_in_sorted, splitmix64, run_offsets
from holdfast.llm.tasks import iter_chunks, ship_package, max_words_in_memory

# Returns parallel arrays of keys and owners for a chunk of rows. Each key should appear only once per owner.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# With the top N keys tracked, no other key accounts for more than 2/N of all entries.
_MAX_FREQUENT_KEYS = 100_000
_FILTER_BITS = 20


def shared_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return one row per ``owner`` of each ``key`` that has multiple owners. ``is_first`` flags the minimum owner.

    ``holders`` is the key's owner count. It is approximate for frequent keys, but consistent across a key's rows.
    ``texts`` must have a ``text`` column and is scanned twice.
    """
    spark = texts.sparkSession
    ship_package(spark)
    batch_size = max_words_in_memory(spark)
    num_entries, frequent_keys = _collect_key_stats(texts, extract_keys, batch_size)
    frequent_keys_bc = spark.sparkContext.broadcast(frequent_keys)
    num_buckets = max(1, math.ceil(num_entries / batch_size))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, owners in _entries(batches, extract_keys, batch_size):
            yield _partition_entries(keys, owners, frequent_keys_bc.value, num_buckets)

    return (
        texts.mapInArrow(partition_batches, "bucket long, keys binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_entries: _find_shared_keys_in_bucket(
                packed_entries, frequent_keys_bc.value
            ),
            "owner long, key long, holders long, is_first boolean",
        )
    )


@dataclass(frozen=True)
class _FrequentKeys:
    """Sorted frequent keys, with the observed owner count and minimum observed owner of each."""

    keys: np.ndarray
    holders: np.ndarray
    least_owners: np.ndarray

    def among(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the frequent keys in ``keys``, and their corresponding indices in ``self.keys``."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.keys >> 64 - _FILTER_BITS] = True
        candidates = np.flatnonzero(prefix_filter[keys >> 64 - _FILTER_BITS])
        matches, lookup_indices = find_in_sorted(self.keys, keys[candidates])
        return candidates[matches], lookup_indices


def _entries(
    batches: Iterator[pa.RecordBatch], extract_keys: KeyExtractor, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer, count = [], 0
    for chunk in iter_chunks(batches):
        buffer.append(extract_keys(chunk))
        count += len(buffer[-1][0])
        if count >= batch_size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _collect_key_stats(
    texts: DataFrame, extract_keys: KeyExtractor, batch_size: int
) -> tuple[int, _FrequentKeys]:
    """Return the total entry count and the frequent keys. A globally frequent key must be frequent in some chunk."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, owners in _entries(batches, extract_keys, batch_size):
            yield pa.record_batch(
                {
                    "key": pa.nulls(1, pa.int64()),
                    "holders": [len(keys)],
                    "least_owner": [0],
                }
            )
            unique_keys, owners_by_key = _group_owners_by_key(keys, owners)
            counts = owners_by_key.lengths()
            frequent_indices = np.flatnonzero(
                counts > max(1, len(keys) // _MAX_FREQUENT_KEYS)
            )
            min_owners = owners_by_key.values[owners_by_key.offsets[frequent_indices]]
            yield pa.record_batch(
                {
                    "key": unique_keys[frequent_indices],
                    "holders": counts[frequent_indices],
                    "least_owner": min_owners,
                }
            )

    partial_counts = texts.mapInArrow(
        count_keys, "key long, holders long, least_owner long"
    )
    totals = partial_counts.groupBy("key").agg(
        F.sum("holders").alias("holders"), F.min("least_owner").alias("least_owner")
    )
    # The null key holds the total entry count, so it is always among the top rows.
    top_keys = (
        totals.orderBy(desc("holders"), "key").limit(1 + _MAX_FREQUENT_KEYS).toArrow()
    )
    frequent_keys = top_keys.drop_null().sort_by("key")
    return pc.max(top_keys["holders"]).as_py() or 0, _FrequentKeys(
        *(column.to_numpy() for column in frequent_keys.columns)
    )


def _partition_entries(
    keys: np.ndarray, owners: np.ndarray, frequent_keys: _FrequentKeys, num_buckets: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, partitioning frequent keys by owner and all others by key.

    Owners that could be a frequent key's minimum still go to that key's bucket, where the minimum is resolved.
    """
    matches, lookup_indices = frequent_keys.among(keys)
    non_first_indices = matches[
        owners[matches] > frequent_keys.least_owners[lookup_indices]
    ]
    partition_keys = keys.copy()
    partition_keys[non_first_indices] = splitmix64(owners[non_first_indices])
    # Use the narrowest dtype to speed up the sort.
    bucket_ids = (partition_keys.view(np.uint64) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "keys": Ragged(keys[order], offsets).to_bytes(),
            "owners": Ragged(owners[order], offsets).to_bytes(),
        }
    )


def _find_shared_keys_in_bucket(
    packed_entries: pa.Table, frequent_keys: _FrequentKeys
) -> pa.Table:
    keys, owners = (
        Ragged.from_bytes(packed_entries[name], np.int64).values
        for name in ("keys", "owners")
    )
    unique_keys, owners_by_key = _group_owners_by_key(
        keys, owners, even_if_single=frequent_keys.among(keys)[0]
    )
    counts = owners_by_key.lengths()
    min_owners = owners_by_key.values[owners_by_key.offsets[:-1]]
    matches, lookup_indices = frequent_keys.among(unique_keys)
    counts[matches], min_owners[matches] = frequent_keys.holders[
        lookup_indices
    ], np.minimum(min_owners[matches], frequent_keys.least_owners[lookup_indices])
    key_indices = owners_by_key.row_numbers()
    owner_ids = owners_by_key.values
    table = pa.table(
        {
            "owner": owner_ids,
            "key": unique_keys[key_indices],
            "holders": counts[key_indices],
            "is_first": owner_ids == min_owners[key_indices],
        }
    )
    return table.filter(counts[key_indices] > 1)


def _group_owners_by_key(
    keys: np.ndarray, owners: np.ndarray, even_if_single: np.ndarray | slice = slice(0)
) -> tuple[np.ndarray, Ragged]:
    """Return the keys that occur more than once, and the sorted, distinct owners of each.

    Keys at the ``even_if_single`` indices are included even if they occur only once.
    """
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    keep_mask = np.zeros(len(keys), bool)
    keep_mask[order[duplicate_indices]] = keep_mask[order[duplicate_indices + 1]] = (
        keep_mask[even_if_single]
    ) = True
    keys, owners = keys[keep_mask], owners[keep_mask]
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    is_new_pair = np.ones(len(keys), bool)
    is_new_pair[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    offsets = run_offsets(keys[is_new_pair])
    return keys[is_new_pair][offsets[:-1]], Ragged(owners[is_new_pair], offsets)
