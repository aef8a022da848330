import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from holdfast.llm.arrays import find_in_sorted
from holdfast.llm.search import SearchIndex
from holdfast.llm.wand import BlockMaxWand, Bm25, Shard
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_bm25(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Score all query-document pairs with BM25 and return each query's top k as (query_id, rank, doc_id, score)."""
    docs = [
        (doc_id, Counter(split_words(text)), len(split_words(text)))
        for doc_id, text in rows
    ]
    mean_length = sum(length for *_, length in docs) / len(docs)
    doc_freqs = Counter(term for _, doc_tf, _ in docs for term in doc_tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def score(query_tf: Counter, doc_tf: Counter, length: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * length / mean_length)
        shared_terms = query_tf.keys() & doc_tf.keys()
        return math.fsum(
            query_tf[term]
            * idf[term]
            * doc_tf[term]
            * 2.2
            / (doc_tf[term] + length_norm)
            for term in shared_terms
        )

    hits = []
    for query_id, text in queries:
        query_tf = Counter(split_words(text))
        top_k = sorted(
            (-score(query_tf, doc_tf, length), doc_id)
            for doc_id, doc_tf, length in docs
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


def test_top_k_across_shards_and_query_batches_matches_brute_force(
    spark, tmp_path, little_memory
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 450, 5 + n % 450 % 90) for n in range(900)),
        generate_text("long", 20_000),
    ]
    rows = [*enumerate(texts), (20, texts[20])][::-1]
    queries = [*enumerate([*texts[:40], texts[-1], "ka", "KA nowhere", "nowhere"])]
    docs = documents(spark, [*rows, (None, "ka")]).withColumn("score", lit("mine"))
    SearchIndex.build(docs, str(tmp_path / "index"))
    index = SearchIndex.open(spark, str(tmp_path / "index"))
    assert index.shards.count() > 3
    queries_df = documents(
        spark, [*queries, queries[20], (None, "ka")]
    ).withColumnRenamed("doc_id", "query_id")
    hits = sorted(index.search(queries_df, k=5).collect())
    expected = brute_force_bm25(rows, queries, 5)
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit.score for hit in hits] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-4
    )


def test_short_queries_prune_most_blocks_and_return_exact_results():
    rows = [(n, generate_text(n, 20 + n % 100)) for n in range(6000)]
    queries = [(n, generate_text(("query", n), 4)) for n in range(30)]
    doc_shard, query_shard = (
        Shard.of(pa.record_batch(list(zip(*records)), names=["doc_id", "text"]))
        for records in (rows, queries)
    )
    doc_freqs = np.zeros(len(query_shard.terms))
    matched_terms, posting_list_indices = find_in_sorted(
        doc_shard.terms, query_shard.terms
    )
    doc_freqs[matched_terms] = doc_shard.list_lengths[posting_list_indices]
    wand = BlockMaxWand(
        query_shard, doc_freqs, Bm25(len(rows), doc_shard.lengths.mean()), k=3
    )
    wand.search(doc_shard)
    assert wand.scored_pairs < 0.4 * len(rows) * len(queries)
    actual = sorted(
        (hit["query_id"], hit["doc_id"]) for hit in wand.results().to_pylist()
    )
    assert actual == sorted(
        (query_id, doc_id)
        for query_id, _, doc_id, _ in brute_force_bm25(rows, queries, 3)
    )


@pytest.mark.parametrize(
    "rows, queries",
    [
        ([], [(1, "a")]),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "a")], [(1, "")]),
    ],
)
def test_empty_index_or_queries_return_no_hits(spark, tmp_path, rows, queries):
    index = SearchIndex.build(documents(spark, rows), str(tmp_path / "index"))
    assert (
        index.search(
            documents(spark, queries).withColumnRenamed("doc_id", "query_id")
        ).collect()
        == []
    )
