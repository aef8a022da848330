"""Streaming Parquet file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LINES_SCHEMA = (
    "invoice string, stockcode string, description string, quantity string, invoicedate string, price string, "
    "customer_id string, country string"
)
INVOICE_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
    "unit_price decimal(10,2), customer_id bigint, country string, loaded_at timestamp_ntz"
)
SCORE_UPLOADS_SCHEMA = "upload_id bigint, received_at timestamp_ntz, customer_id string, snapshot_date string, churn_probability string"

DEFAULT_BATCH_BYTES = 16 * 1024**3


def read_file_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``path``, processing any backlog in micro-batches of about ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
