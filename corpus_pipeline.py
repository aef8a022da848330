"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the output of the previous stage. All but the last
preserve the documents schema: a stage that modifies the text also updates ``n_chars``, and other columns pass through
regardless of their names. The first stage filters out documents with null text, and later stages treat null text as
empty. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from holdfast.llm.expressions import WORD
from holdfast.llm.jaccard_join import drop_near_duplicates
from holdfast.llm.packing import pack_pieces
from holdfast.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from holdfast.llm.queries import SEQUENCE_TOKENS, token_pieces, trusted_ids
from holdfast.llm.secret_scan import BlobScanCache, redact
from holdfast.llm.substring_dedup import remove_repeated_passages
from holdfast.queries.inputs import read_source
from holdfast.sources.workspace import Workspace, materialize, scratch_path


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that are too short, repetitive, or dissimilar to the trusted documents."""
    model = LikelihoodRatio.fit(docs, trusted_ids(spark, data_dir))
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, model).where("kept")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, dropping any document this leaves with no words."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduplicated_df = remove_repeated_passages(df).withColumn(
            "is_changed", col("removed_words") > 0
        )
        return deduplicated_df.where(~col("is_changed") | col("text").rlike(WORD))

    return _apply_preserving_columns(docs, deduplicate_passages)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens without dropping any rows."""

    def scan_and_redact(df: DataFrame) -> DataFrame:
        scanned_df = BlobScanCache(spark, scratch_path(spark, "ledger")).scan(df)
        findings = col("findings")
        return scanned_df.withColumns(
            {"text": redact(col("text"), findings), "is_changed": size(findings) > 0}
        )

    return _apply_preserving_columns(docs, scan_and_redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and packed position, as input to ``assemble_sequences``."""
    return pack_pieces(
        token_pieces(docs).withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = read_source(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with the pass-through columns nested in a struct so its output cannot overwrite them."""
    quoted = {name: "`" + name.replace("`", "``") + "`" for name in docs.columns}
    other_cols = [name for name in docs.columns if name != "text"]
    result = transform(
        docs.select(
            "doc_id",
            "text",
            struct(*(quoted[name] for name in other_cols)).alias("others"),
        )
    )
    columns = {
        name: col("others")[name] if name in other_cols else col(name)
        for name in docs.columns
    }
    if "n_chars" in columns and "is_changed" in result.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("is_changed"), length).otherwise(
            columns["n_chars"]
        )
    return result.select(*(column.alias(name) for name, column in columns.items()))
