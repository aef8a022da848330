"""Score document quality with a weighted k-nearest-neighbours classifier in a latent semantic (LSA) space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from holdfast.llm.arrays import ArrowColumn, Ragged, splitmix64
from holdfast.llm.expressions import text_or_empty
from holdfast.llm.tasks import select_id_and_text, map_texts, make_text_udf
from holdfast.llm.words import Words

# Feature hashing: words map to the first half of the term vector, and word shapes to the second.
_BUCKETS_PER_GROUP = 512
_NUM_TERMS = 2 * _BUCKETS_PER_GROUP
_BLOCK_ROWS = 128
# Floating-point tolerance: cosine similarities closer than this are treated as tied.
_EPSILON = 1e-9

# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0"; keep other bytes.
_BYTE_SHAPES = np.arange(256)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model: labelled unit vectors and the projection from term frequencies into their embedding space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        dimensions: int = 64,
    ) -> NeighbourClassifier:
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

        ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Rows with nulls are ignored. For duplicate ids, labels
        are averaged and the lexicographically greatest text is used. ``max_examples`` also bounds the data collected
        to the driver (4 kB per example) and broadcast (8 bytes per dimension per example).
        """
        examples = _sample_examples(select_id_and_text(docs), labels, max_examples)
        features = map_texts(
            examples,
            _featurize_examples,
            "doc_id long, label double, terms binary",
            max_rows=1024,
        )
        features = features.toArrow().sort_by("doc_id")
        tf = Ragged.from_bytes(features["terms"], np.float32).values.reshape(
            -1, _NUM_TERMS
        )
        idf = (np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0))) + 1).astype(
            np.float32
        )
        tfidf = _normalize_rows(tf * idf)
        eigenvalues, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[
            -dimensions:
        ]
        projection = idf[:, None] * eigenvectors[:, top_components]
        vectors = np.vstack(
            [_normalize_rows(block @ projection) for block in np.array_split(tf, 16)]
        )
        return cls(projection, vectors, features["label"].to_numpy())

    def score(
        self, docs: DataFrame, neighbours: int = 15, sharpness: float = 8.0
    ) -> DataFrame:
        """Add or replace ``score``: the mean label of the nearest examples, weighted by ``cosine ** sharpness``.

        The search is brute force and includes all examples tied with the k-th nearest. A text with no similar
        example gets the overall mean label, or 0.5 if the model has no examples. Null text is treated as empty.
        Scores depend only on the text, so duplicate rows and null ids do not affect them.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            blocks = (
                texts.slice(start, _BLOCK_ROWS)
                for start in range(0, len(texts), _BLOCK_ROWS)
            )
            return pa.array(
                np.concatenate(
                    [model.value.vote(block, neighbours, sharpness) for block in blocks]
                )
            )

        return docs.withColumn(
            "score",
            make_text_udf(docs.sparkSession, score_batch, "double")(text_or_empty()),
        )

    def embed(self, texts: ArrowColumn) -> np.ndarray:
        return _normalize_rows(_term_frequencies(texts) @ self.projection)

    def vote(self, texts: ArrowColumn, neighbours: int, sharpness: float) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.embed(texts) @ self.vectors.T
        kth_idx = max(len(self.labels) - neighbours, 0)
        cutoff = np.partition(cosines, kth_idx, axis=1)[:, kth_idx, None]
        text_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= np.maximum(cutoff - _EPSILON, _EPSILON)),
            len(self.labels),
        )
        weights = cosines[text_idx, example_idx] ** sharpness
        weight_sums = np.bincount(text_idx, weights, len(texts))
        label_sums = np.bincount(
            text_idx, weights * self.labels[example_idx], len(texts)
        )
        return np.divide(
            label_sums,
            weight_sums,
            out=np.full(len(texts), self.labels.mean()),
            where=weight_sums > 0,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents by id before joining their text, so only the sampled texts are shuffled."""
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .dropna()
    )
    matched = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return (
        docs.join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def _featurize_examples(examples: pa.RecordBatch) -> dict:
    tf = Ragged(
        _term_frequencies(examples["text"]).ravel(),
        _NUM_TERMS * np.arange(len(examples) + 1),
    )
    return {
        "doc_id": examples["doc_id"],
        "label": examples["label"],
        "terms": tf.to_bytes(),
    }


def _term_frequencies(texts: ArrowColumn) -> np.ndarray:
    """Return square-root-scaled counts of hashed words and word shapes.

    A shape encodes the classes of a word's first and last bytes, and whether it repeats the previous word. Each
    text also gets a log-scale length feature, because cosine similarity would otherwise ignore length.
    """
    words = Words.of(texts, fold_case=False)
    hashes = words.hashes()
    text_bytes = words.texts.values
    text_idx = hashes.row_numbers()
    word_counts = hashes.lengths()
    is_repeat = (np.diff(hashes.values, prepend=0) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    shapes = (
        _BYTE_SHAPES[text_bytes[words.starts]] << 9
        | _BYTE_SHAPES[text_bytes[words.ends - 1]] << 1
        | is_repeat
    )
    flat_idx = np.concatenate(
        [
            hashes.values % _BUCKETS_PER_GROUP,
            _BUCKETS_PER_GROUP + splitmix64(shapes) % _BUCKETS_PER_GROUP,
        ]
    ) + np.tile(text_idx * _NUM_TERMS, 2)
    counts = (
        np.bincount(flat_idx, minlength=len(texts) * _NUM_TERMS)
        .reshape(-1, _NUM_TERMS)
        .astype(np.float32)
    )
    length_bins = -1 - np.frexp(np.minimum(word_counts, 64))[1].astype(np.int64)
    counts[
        np.arange(len(texts)),
        _BUCKETS_PER_GROUP + splitmix64(length_bins) % _BUCKETS_PER_GROUP,
    ] += 4
    return np.sqrt(counts)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
