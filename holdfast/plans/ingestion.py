"""Jobs that ingest raw lines into the transactions table and export it for downstream tools."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from holdfast.functions.arithmetic import zero_if_null, get_sum_function
from holdfast.operators.cleaning import (
    NON_SALE_REASONS,
    clean_transactions,
    get_rejected_lines,
)
from holdfast.plans.stages import report_counts
from holdfast.sources.exports import (
    LOADED,
    UNCLOSED_QUOTE,
    read_export,
    read_landing_zone,
)
from holdfast.sources.schema import LINE_KEY
from holdfast.sources.tables import (
    Table,
    sort_skew_safe,
    load,
    nullify_empty_strings,
    write_ordered,
    write_table,
)
from holdfast.sources.workspace import releasing_tables

log = logging.getLogger(__name__)


@releasing_tables()
def build_transactions(spark: SparkSession, export: Table, output: str) -> DataFrame:
    """Clean raw lines from a DataFrame or a CSV export path, and write them sorted by invoice date."""
    transactions = clean_transactions(_load_raw_lines(spark, export))
    return report_counts(write_ordered(transactions, output, "invoice_date"), output)


@releasing_tables()
def build_quarantine(spark: SparkSession, export: Table, output: str) -> DataFrame:
    """Write the raw lines rejected by cleaning, and check that valid and rejected counts sum to the input count."""
    raw_lines = _load_raw_lines(spark, export)
    quarantine = write_table(get_rejected_lines(raw_lines), output)
    input_count = raw_lines.count()
    valid_count = clean_transactions(raw_lines).count()
    rejected_count = quarantine.count()
    if valid_count + rejected_count != input_count:
        raise RuntimeError(
            f"Of {input_count} lines, {valid_count} were kept and {rejected_count} rejected; did the input change?"
        )
    log.info("Wrote %s: %d of %d lines rejected", output, rejected_count, input_count)
    return quarantine


@releasing_tables()
def ingest_landing(
    spark: SparkSession, folder: str, output: str, refused_output: str
) -> DataFrame:
    """Clean all files in a landing directory into one table, and write a list of rejected files with reasons."""
    landing = read_landing_zone(spark, folder)
    rejected_files = write_table(landing.files.where(~col("accepted")), refused_output)
    if rejected_count := rejected_files.count():
        log.warning(
            "%d files were refused; they are listed in %s",
            rejected_count,
            refused_output,
        )
    transactions = clean_transactions(landing.raw_lines, keep=["source_file"])
    return report_counts(write_ordered(transactions, output, "invoice_date"), output)


@releasing_tables()
def reconcile_landing(
    spark: SparkSession, folder: str, output: str, quarantine_output: str
) -> DataFrame:
    """Reconcile record counts for every file in a landing directory, and quarantine the rejected records.

    Returns one row per file. For a loaded file, the kept, non-sale and invalid counts must sum to its record count.
    """
    landing = read_landing_zone(spark, folder)
    quarantine = write_table(get_rejected_lines(landing.raw_lines), quarantine_output)
    transactions = clean_transactions(landing.raw_lines, keep=["source_file"])
    is_non_sale = col("reason").isin(*NON_SALE_REASONS)
    metrics_by_df = {
        landing.records: {"record_count": count("*")},
        transactions: {
            "kept_count": count("*"),
            "revenue": get_sum_function(transactions, "total_price")("total_price"),
        },
        quarantine: {
            "non_sale_count": count_if(is_non_sale),
            "invalid_count": count_if(~is_non_sale),
        },
    }
    file_stats = landing.files
    for df, metrics in metrics_by_df.items():
        aggregated = df.groupBy("source_file").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        file_stats = file_stats.join(aggregated, "source_file", "left")
    count_cols = ("kept_count", "non_sale_count", "invalid_count")
    record_count = when(
        col("status") != UNCLOSED_QUOTE, zero_if_null("record_count")
    ).alias("record_count")
    metrics = [zero_if_null(name).alias(name) for name in (*count_cols, "revenue")]
    reconciliation = write_table(
        file_stats.select("source_file", "status", record_count, *metrics), output
    )
    if mismatch := reconciliation.where(
        (col("status") == LOADED) & (sum(map(col, count_cols)) != col("record_count"))
    ).first():
        raise RuntimeError(
            f"The records of {mismatch.source_file} do not add up: {mismatch}"
        )
    return reconciliation


def export_transactions(
    spark: SparkSession, transactions: Table, output: str
) -> DataFrame:
    """Export transactions sorted by invoice date, and return the written rows that have no nulls in ``LINE_KEY``."""
    normalized = nullify_empty_strings(load(spark, transactions))
    return write_table(sort_skew_safe(normalized, "invoice_date"), output).dropna(
        subset=LINE_KEY
    )


def _load_raw_lines(spark: SparkSession, export: Table) -> DataFrame:
    return read_export(spark, export) if isinstance(export, str) else export
