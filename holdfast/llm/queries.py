"""Queries that apply the text operators to source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from holdfast.llm.expressions import is_held_out
from holdfast.llm.jaccard_join import similarity_components
from holdfast.llm.language_model import score_documents
from holdfast.llm.packing import split_into_pieces, pack_pieces
from holdfast.llm.quality_classifier import NeighbourClassifier
from holdfast.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from holdfast.llm.search import SearchIndex
from holdfast.llm.secret_scan import BASE_RULES, BlobScanCache
from holdfast.llm.sentence_pieces import SentencePieces
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from holdfast.queries.inputs import read_source
from holdfast.sources.workspace import scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled high quality, holding out a fifth from training."""
    docs = _load_texts(spark, data_dir)
    labels = (
        read_source(spark, data_dir, "labels")
        .where(~is_held_out(5))
        .select("doc_id", col("quality").alias("label"))
    )
    scored = NeighbourClassifier.fit(docs, labels).score(docs)
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits in the corpus, using the full text of every hundredth document as a query."""
    docs = _load_texts(spark, data_dir)
    queries = docs.where(col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return SearchIndex.build(docs, scratch_path(spark, "index")).search(queries, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = token_pieces(_load_texts(spark, data_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, trusted-text log-likelihood ratio and filter decision."""
    docs = _load_texts(spark, data_dir)
    scored = apply_quality_rules(
        docs, LikelihoodRatio.fit(docs, trusted_ids(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with flags for cross-library parity and round-trip decoding."""
    encoded = SentencePieces(spark, _vocabulary_path("piece_bpe_32k.model")).encode(
        _load_texts(spark, data_dir)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "has_parity",
        "round_trips",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long paragraphs and passages that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(_load_texts(spark, data_dir)).select(
        "doc_id", "removed_words", "removed_spans", "text"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    scanned = BlobScanCache(spark, scratch_path(spark, "ledger")).scan(
        _load_texts(spark, data_dir)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_findings(_filter_findings(*kinds)), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on the rule-matched pages."""
    return filter_urls(
        read_source(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return similarity_components(_load_texts(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(_load_texts(spark, data_dir), is_training=~is_held_out(10))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality."""
    return (
        read_source(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the training vocabulary and split them into pieces that fit the sequence length."""
    return split_into_pieces(
        docs, _vocabulary_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "documents").select("doc_id", "text")


def _vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _filter_findings(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
