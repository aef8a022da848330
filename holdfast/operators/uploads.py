"""Parsing, validation and deduplication of churn scores uploaded as raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from holdfast.functions.parsing import (
    clean_id,
    pushdown_barrier,
    parse_date,
    parse_number,
)
from holdfast.sources.schema import (
    SNAPSHOT_KEY,
    canonicalize_columns,
    existing_columns,
    require_columns,
)

_PARSERS = {
    "customer_id": clean_id,
    "snapshot_date": parse_date,
    "churn_probability": parse_number,
    "rfm_recency_days": parse_number,
    "frequency": parse_number,
}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Canonicalize column names and parse values; unparseable values become null. Supports batch and streaming input."""
    canonical = canonicalize_columns(uploads)
    require_columns(canonical, [*SNAPSHOT_KEY, "churn_probability"], "score uploads")
    parsed_cols = {
        name: _PARSERS[name](col(name))
        for name in existing_columns(canonical, list(_PARSERS))
    }
    return canonical.select(
        *(name for name in canonical.columns if name not in parsed_cols),
        pushdown_barrier(parsed_cols),
    )


def upload_rejection_reason() -> Column:
    """Return the rejection reason for a parsed upload, or null if it is valid."""
    return (
        when(isnull("customer_id"), "no_customer")
        .when(isnull("snapshot_date"), "bad_date")
        .when(isnull("churn_probability"), "bad_probability")
        .when(~col("churn_probability").between(0, 1), "out_of_range")
    )


def get_valid_uploads(uploads: DataFrame) -> DataFrame:
    return parse_uploads(uploads).where(upload_rejection_reason().isNull())


def get_invalid_uploads(uploads: DataFrame) -> DataFrame:
    """Return the invalid uploads with their original values and a rejection ``reason``."""
    parsed = parse_uploads(uploads.select(struct("*").alias("original"), "*"))
    return parsed.select("original.*", upload_rejection_reason().alias("reason")).where(
        col("reason").isNotNull()
    )


def get_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the last valid upload received for each customer and date, breaking ties by highest upload id.

    Uses an aggregate rather than a window, so that heavily duplicated keys are reduced before the shuffle.
    """
    latest = F.max(struct("received_at", "upload_id", "churn_probability"))
    return (
        get_valid_uploads(uploads)
        .groupBy(*SNAPSHOT_KEY)
        .agg(latest.alias("latest"))
        .select(*SNAPSHOT_KEY, "latest.*")
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Parse every upload and add a ``status``: its rejection reason, ``accepted`` or ``superseded``."""
    accepted = get_accepted_uploads(uploads).select(
        "upload_id", lit("accepted").alias("status")
    )
    status = coalesce(upload_rejection_reason(), "status", lit("superseded"))
    joined = parse_uploads(uploads).drop("status").join(accepted, "upload_id", "left")
    return joined.select(
        "upload_id", *SNAPSHOT_KEY, "churn_probability", status.alias("status")
    )
