"""Ingestion queries: cleaning, quarantine, header validation and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.uploads import validate_uploads
from holdfast.plans.incremental import ScoreHistory
from holdfast.plans.ingestion import (
    build_quarantine,
    build_transactions,
    export_transactions,
)
from holdfast.queries.inputs import sales, read_source
from holdfast.sources.exports import HEADER_REPORT_COLUMNS, check_headers
from holdfast.sources.schema import cast_decimals_to_double
from holdfast.sources.workspace import scratch_path


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web shop's raw text export into typed transactions, dropping returns and invalid lines."""
    return build_transactions(
        spark,
        read_source(spark, data_dir, "raw_lines"),
        scratch_path(spark, "transactions"),
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines dropped by cleaning, with rejection reasons so they can be fixed upstream."""
    return build_quarantine(
        spark,
        read_source(spark, data_dir, "raw_lines"),
        scratch_path(spark, "quarantine"),
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch export file's missing columns and whether it passes validation."""
    return check_headers(read_source(spark, data_dir, "export_files")).select(
        "file_id", "file_name", *HEADER_REPORT_COLUMNS
    )


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export purchases to CSV in time order and reload them with their schema, as a downstream consumer would."""
    return cast_decimals_to_double(
        export_transactions(
            spark, sales(spark, data_dir), scratch_path(spark, "transactions.csv")
        )
    )


def score_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded score with its validation status: invalid, superseded or accepted."""
    return validate_uploads(read_source(spark, data_dir, "score_uploads"))


def score_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted uploads into the stored score history and return the result."""
    history = ScoreHistory(spark, scratch_path(spark, "score_history"))
    history.create(read_source(spark, data_dir, "score_history"))
    history.merge(read_source(spark, data_dir, "score_uploads"))
    return history.read()
