"""Tests for the predefined queries and the corpus pipeline against source tables."""

import hashlib
import math
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm import queries, queries_sql
from holdfast.queries.inputs import read_source
from holdfast.sources.workspace import materialize
from tests.builders import create_df
from tests.comparison import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpus import apply_random_edits, generate_text, get_vocabulary_path


@pytest.fixture(scope="module")
def texts(spark, medium_tables):
    return dict(
        read_source(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def quality(spark, medium_tables):
    return dict(
        read_source(spark, medium_tables, "labels")
        .select("doc_id", "quality")
        .collect()
    )


@pytest.fixture
def row_per_document(spark, medium_tables, texts):
    def run_query(query):
        rows = query(spark, medium_tables).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return rows

    return run_query


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_scores_predict_held_out_labels(row_per_document, quality):
    rows = row_per_document(queries.quality_scores)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_quality_verdicts_keep_high_quality_and_drop_low_quality_documents(
    row_per_document, quality
):
    rows = [
        row
        for row in row_per_document(queries.quality_verdicts)
        if row.doc_id in quality
    ]
    assert all(row.kept != row.base_failed for row in rows if quality[row.doc_id])
    assert np.mean([row.kept for row in rows if not quality[row.doc_id]]) < 0.05


def test_similar_documents_returns_self_match_for_each_query(
    spark, medium_tables, texts
):
    hits = (
        queries.similar_documents(spark, medium_tables)
        .where("query_id = doc_id")
        .collect()
    )
    assert sorted(hit.query_id for hit in hits) == sorted(
        doc_id for doc_id in texts if doc_id % 100 == 0
    )


def test_packed_pieces_use_near_minimal_sequence_count(spark, medium_tables, texts):
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    assert len({row.sequence_id for row in pieces}) <= 1 + math.ceil(
        sum(row.length for row in pieces) / 4096
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    for row in pieces:
        ids = np.array(tokenizer.encode(texts[row.doc_id]).ids + [1], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + 4096])


def test_sentence_piece_ids_match_reference_and_round_trip(row_per_document, texts):
    processor = SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )
    for row in row_per_document(queries.sentence_piece_ids):
        assert (
            row.ids == processor.encode(texts[row.doc_id])
            and row.has_parity
            and row.round_trips
        )


def test_secret_findings_hash_and_counts_match_spans(row_per_document):
    rows = row_per_document(queries.secret_findings)
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(row.spans.count, ("assign:", "access:", "hex:"))
        )


def test_url_classifier_predictions_agree_with_rules(spark, medium_tables):
    rows = queries.url_verdicts(spark, medium_tables).collect()
    assert len(rows) == read_source(spark, medium_tables, "pages").count()
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        > 0.95
    )


def test_near_duplicate_groups_match_sql(spark, medium_tables):
    groups = queries.near_duplicate_groups(spark, medium_tables)
    assert_matches_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS, medium_tables)


def test_passage_dedup_empties_later_duplicates_and_preserves_most_documents(
    row_per_document, texts
):
    rows = row_per_document(queries.deduplicated_passages)
    first_doc_by_text = {}
    for row in sorted(rows):
        if (
            first_doc_by_text.setdefault(texts[row.doc_id], row.doc_id) < row.doc_id
            and len(texts[row.doc_id].split()) >= 50
        ):
            assert row.text.strip() == ""
    assert np.mean([row.text == texts[row.doc_id] for row in rows]) > 0.7


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    row_per_document,
):
    rows = row_per_document(queries.language_model_scores)
    assert all(row.held_out == (assign_fold(row.doc_id, 10) == 0) for row in rows)
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pipeline_stages_transform_documents_and_preserve_schema(spark, tmp_path):
    # The low-quality text and the password are synthetic test data.
    passage = generate_text("passage", 60)
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(20, 80)}
    expected = {
        **clean_texts,
        1: f"{generate_text(1, 80)} {passage}",
        None: generate_text("no id", 50),
        9: generate_text("long", 9000),
    }
    rows = [
        *expected.items(),
        (1, expected[1]),
        (2, apply_random_edits(expected[1], 1, 2)),
        (3, f"{generate_text(3, 80)} so {passage}"),
        (4, f"{generate_text(4, 80)} password=made_up"),
        (5, generate_text(5, 300).replace(" ", " *** ")),
        *((6, None), (7, ""), (8, "again " * 50)),
    ]
    schema = "doc_id long, text string, lang string, n_chars long, kept string, findings string, others string"
    docs = create_df(
        spark,
        schema,
        *(
            (doc_id, text, None, text and len(text) or None, "a", "b", "c")
            for doc_id, text in rows
        ),
    )
    docs.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(
        spark, "doc_id long, quality int", *((doc_id, 1) for doc_id in clean_texts)
    ).write.parquet(f"{tmp_path}/labels.parquet")

    expected |= {
        3: f"{generate_text(3, 80)} so ",
        4: f"{generate_text(4, 80)} [REDACTED]",
    }
    stage_df = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, str(tmp_path)), name)
        assert stage_df.dtypes == docs.dtypes
    assert collect_sorted_rows(stage_df) == sort_rows(
        (doc_id, text, None, len(text), "a", "b", "c")
        for doc_id, text in expected.items()
    )

    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts.collect()) == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, small_tables, name, stage):
    null_df = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        [None] * 5,
    )
    assert stage(spark, null_df.limit(0), small_tables).collect() == []
    assert len(stage(spark, null_df, small_tables).collect()) == (
        name != "quality_rules"
    )
