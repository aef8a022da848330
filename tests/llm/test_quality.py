import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from holdfast.llm.quality_classifier import NeighbourClassifier
from holdfast.llm.quality_rules import TOKEN, LikelihoodRatio, apply_quality_rules
from holdfast.llm.queries_sql import QUALITY_COUNTS
from tests.builders import create_df
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 7 > 1


def generate_quality_sample(doc_id: int) -> str:
    """Generate clean prose or synthetic low-quality text (all caps or pipe-delimited)."""
    text = generate_text(doc_id, 30 + doc_id % 100)
    return (
        text
        if is_high_quality(doc_id)
        else [text.upper().replace(" ", "!! "), text.replace(" ", " | ")][doc_id % 7]
    )


@pytest.fixture(scope="module")
def graded(spark):
    return documents(
        spark, [(doc_id, generate_quality_sample(doc_id)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def classifier(spark, graded):
    labels = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(200)] + [
        (3, 1),
        (None, 0),
        (250, None),
        (999, 0),
    ]
    return NeighbourClassifier.fit(
        graded, create_df(spark, "doc_id long, label int", *labels), max_examples=150
    )


def test_classifier_predicts_unlabelled_documents(graded, classifier):
    assert classifier.vectors.shape == (150, 64)
    scored = classifier.score(graded.where("doc_id >= 200")).collect()
    assert [row.score >= 0.3 for row in scored] == [
        is_high_quality(row.doc_id) for row in scored
    ]


def test_blockwise_knn_scores_match_brute_force(spark, classifier):
    mixed_texts = [
        generate_quality_sample(n)[:60] + generate_quality_sample(n + 1)[:n]
        for n in range(400)
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + mixed_texts), (None, "one")]
    docs = documents(spark, rows * 2).coalesce(1).withColumn("score", lit("old"))
    for row in classifier.score(docs, neighbours=5, sharpness=2).collect():
        similarities = (
            classifier.vectors @ classifier.embed(pa.array([row.text or ""]))[0]
        )
        nearest = [
            idx for idx in np.argsort(-similarities)[:5] if similarities[idx] > 0
        ]
        indices, weights = (
            (nearest, similarities[nearest] ** 2) if nearest else (slice(None), None)
        )
        assert row.score == pytest.approx(
            np.average(classifier.labels[indices], weights=weights)
        )


def test_knn_includes_ties_and_defaults_to_half_when_untrained(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(4)])
    labels = create_df(spark, "doc_id long, label int", (0, 1), (1, 0), (2, 0), (3, 0))
    assert (
        collect_sorted_rows(
            NeighbourClassifier.fit(docs, labels).score(docs, neighbours=1), "score"
        )
        == [(0.25,)] * 4
    )
    untrained = NeighbourClassifier.fit(docs.limit(0), labels)
    assert collect_sorted_rows(untrained.score(docs), "score") == [(0.5,)] * 4
    assert untrained.score(docs.limit(0)).collect() == []


def test_quality_counts_match_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    noisy_texts = [
        "".join(rng.choices(["a ", "A ", "a\n", "#\r\n", " \n"], [20, 4, 4, 1, 1], k=n))
        for n in range(80)
    ]
    boundary_text = " ".join(f"w{n % 9 if n < 18 else n}" for n in range(60))
    texts = [
        *EDGE_CASE_TEXTS,
        *noisy_texts,
        boundary_text,
        boundary_text[:-4],
        "again " * 30_000,
        generate_text(1, 30_000),
    ]
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = apply_quality_rules(docs, LikelihoodRatio((0,))).drop(
        "text", "log_ratio", "kept"
    )
    assert_matches_sql(counts, QUALITY_COUNTS, str(tmp_path))


def test_log_ratios_match_reference_and_reject_low_quality_text(spark, graded):
    trusted_ids = [doc_id for doc_id in range(200) if is_high_quality(doc_id)]
    model = LikelihoodRatio.fit(
        graded,
        create_df(spark, "doc_id long", *zip([*trusted_ids, 2, None])),
        hash_bits=9,
    )

    tokens_by_doc = {
        doc_id: re.findall(TOKEN, generate_quality_sample(doc_id))
        for doc_id in range(300)
    }
    ngrams = {
        doc_id: [*((token, None) for token in tokens), *zip(tokens, tokens[1:])]
        for doc_id, tokens in tokens_by_doc.items()
    }
    bucket_expr = expr(
        "pmod(if(b is null, xxhash64(a), xxhash64(xxhash64(a), xxhash64(b))), 512)"
    )
    ngrams_df = create_df(
        spark,
        "a string, b string",
        *{ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams},
    )
    buckets = {
        (a, b): bucket
        for a, b, bucket in ngrams_df.select("a", "b", bucket_expr).collect()
    }
    target, raw = (
        Counter(buckets[ngram] for doc_id in doc_ids for ngram in ngrams[doc_id])
        for doc_ids in (trusted_ids, ngrams)
    )
    log_ratios = {
        key: math.log((target[key] + 5) / (raw[key] * target.total() / raw.total() + 5))
        for key in raw
    }

    filtered = apply_quality_rules(graded, model)
    for row in filtered.collect():
        assert row.log_ratio == pytest.approx(
            np.mean([log_ratios[buckets[ngram]] for ngram in ngrams[row.doc_id]]),
            abs=5e-4,
        )
        assert row.kept == is_high_quality(row.doc_id)
    assert not re.search(
        "Python|Arrow|Exchange",
        filtered._jdf.queryExecution().executedPlan().toString(),
    )


def test_only_count_rules_apply_without_trusted_documents(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_quality_sample(0)),
        (2, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"kept": lit("old"), "_fields": lit("mine")}
    )
    filtered = apply_quality_rules(docs, LikelihoodRatio.fit(docs, docs.limit(0)))
    expected = [(doc_id, 0.0, text is not None, "mine") for doc_id, text in rows]
    assert collect_sorted_rows(
        filtered, "doc_id", "log_ratio", "kept", "_fields"
    ) == sort_rows(expected)
