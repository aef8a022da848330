"""Exact top-k BM25 search: run block-max WAND on each inverted index shard with global statistics, then merge."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, row_number

from holdfast.llm.arrays import decompress, find_in_sorted
from holdfast.llm.tasks import (
    BYTES_PER_WORD,
    select_id_and_text,
    map_texts,
    max_words_in_memory,
)
from holdfast.llm.wand import BlockMaxWand, Bm25, Shard
from holdfast.sources.workspace import Workspace, scratch_path, create_local_df, store

_SHARD_SCHEMA = ", ".join(
    [
        "n_docs long",
        "n_words long",
        *(f"{field.name} binary" for field in fields(Shard)),
    ]
)
_HIT_SCHEMA = "query_id long, rank int, doc_id long, score double"
_BATCH_QUERIES = 2048
# A task reuses its pruning thresholds across shards. Cap the shard count to keep task retries cheap.
_MAX_SHARDS_PER_TASK = 64


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored in Parquet, one row per shard. Terms are 64-bit hashes of ASCII-lowercased words.

    The index is sharded by document rather than by term, so building needs no shuffle and no word is a hot key.
    """

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> SearchIndex:
        """Index all texts into a new table. Null text is treated as empty, and duplicate rows are indexed separately.
        Rows with a null ``doc_id`` are dropped because results could not identify them. Other columns are ignored.
        """
        return cls(store(_build_shards(select_id_and_text(docs)), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score`` of the top ``k`` hits for each ``text``.

        Ties go to the smaller ``doc_id``. A hit must share a term with the query, so there may be fewer than ``k``,
        and none for null or empty text. Queries with a null id are ignored; for duplicate ids, the lexicographically
        greatest text is used. Queries are broadcast one bounded batch at a time, so any number is supported.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        spark = self.shards.sparkSession
        sc = self.shards.sparkSession.sparkContext
        n_shards, n_docs, n_words = self.shards.agg(
            count("*"), F.sum("n_docs"), F.sum("n_words")
        ).first()
        shards = self.shards.coalesce(
            max(2 * sc.defaultParallelism, n_shards // _MAX_SHARDS_PER_TASK)
        )
        path = scratch_path(spark, "hits")
        store(create_local_df(spark, [], _HIT_SCHEMA), f"{path}/none")
        with Workspace(spark) as workspace:
            for batch_id, record in enumerate(
                _query_batches(workspace, queries) if n_words else ()
            ):
                query_batch = sc.broadcast(record)
                doc_freqs = sc.broadcast(_doc_frequencies(shards, query_batch))
                hits = _top_k_per_partition(
                    shards,
                    query_batch,
                    doc_freqs,
                    Bm25(n_docs, n_words / n_docs, k1, b),
                    k,
                )
                store(_merge_top_k(hits, k), f"{path}/{batch_id}")
                query_batch.destroy()
                doc_freqs.destroy()
        return (
            spark.read.schema(_HIT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )


def _build_shards(texts: DataFrame, **limits: int) -> DataFrame:
    def build_shard(docs: pa.RecordBatch) -> dict:
        shard = Shard.of(docs)
        record = {
            "n_docs": len(docs),
            "n_words": shard.lengths.sum(),
            **shard.to_record(),
        }
        return {name: [value] for name, value in record.items()}

    valid_docs = texts.where(col("doc_id").isNotNull())
    return map_texts(
        valid_docs,
        build_shard,
        _SHARD_SCHEMA,
        max_bytes=_max_shard_bytes(texts.sparkSession),
        **limits,
    )


def _max_shard_bytes(spark: SparkSession) -> int:
    return BYTES_PER_WORD * max_words_in_memory(spark)


def _query_batches(workspace: Workspace, queries: DataFrame) -> Iterator[dict]:
    """Yield query batches as shard records, filled close to capacity because each batch costs an index scan."""
    deduped = queries.groupBy(col("query_id").alias("doc_id")).agg(
        F.max("text").alias("text")
    )
    deduped = workspace.store(select_id_and_text(deduped), "queries")
    n_queries, total_bytes = deduped.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    estimated_batches = max(
        n_queries / _BATCH_QUERIES,
        (total_bytes or 0) / _max_shard_bytes(queries.sparkSession),
    )
    repartitioned = deduped.repartition(max(1, math.ceil(1.1 * estimated_batches)))
    for batch in workspace.store(
        _build_shards(repartitioned, max_rows=_BATCH_QUERIES), "batches"
    ).toLocalIterator():
        yield batch.asDict()


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _doc_frequencies(shards: DataFrame, query_batch: Broadcast) -> np.ndarray:
    """Return the global document frequency of each term in a query batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = decompress(query_batch.value["terms"], ascending=True)
        counts = np.zeros(len(terms), np.int64)
        for record in _records(batches):
            matched, posting_list_idx = find_in_sorted(
                decompress(record["terms"], ascending=True), terms
            )
            counts[matched] += decompress(record["list_lengths"])[posting_list_idx]
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    partial_counts = shards.select("terms", "list_lengths").mapInArrow(
        count_partition, "term long, docs long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    doc_freqs = np.zeros(len(decompress(query_batch.value["terms"])), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["docs"].to_numpy()
    return doc_freqs


def _top_k_per_partition(
    shards: DataFrame, query_batch: Broadcast, doc_freqs: Broadcast, bm25: Bm25, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wand = BlockMaxWand(
            Shard.from_record(query_batch.value), doc_freqs.value, bm25, k
        )
        for record in _records(batches):
            wand.search(Shard.from_record(record))
        yield wand.results()

    return shards.mapInArrow(
        search_partition, "query_id long, doc_id long, score double"
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-partition hits into the global top k. This is exact because all tasks use the same statistics."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )
