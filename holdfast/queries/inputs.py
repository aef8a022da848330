"""Readers for the source tables stored at ``<data_dir>/<table_name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators.cleaning import purchases


def read_source(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines and filter to valid purchases."""
    return purchases(read_source(spark, data_dir, "invoice_lines"))


def read_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an external model's monthly scores, casting counts to long to match this pipeline's schema."""
    count_columns = ("total_orders", "recency_days", "tenure_days")
    return read_source(spark, data_dir, "score_history").withColumns(
        {name: col(name).cast("long") for name in count_columns}
    )
