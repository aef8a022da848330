"""Streaming aggregations for update output mode. They also work on batch DataFrames.

There are no watermarks: late data is always counted, so state never expires. Every aggregation is independent
of row order, and therefore of micro-batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from holdfast.functions.arithmetic import ratio
from holdfast.functions.dates import whole_days
from holdfast.functions.rules import risk_bucket
from holdfast.operators.cleaning import ledger
from holdfast.operators.uploads import get_valid_uploads


def daily_sales(transactions_df: DataFrame) -> DataFrame:
    """Aggregate revenue, line count, and exact distinct order and customer counts by day and country."""
    keys = ["sale_date", "country"]
    lines_df = ledger(transactions_df).withColumn(
        "sale_date", col("invoice_date").cast("date")
    )
    return (
        _add_first_seen_rows(
            lines_df, keys, {"order": "invoice_no", "customer": "customer_id"}
        )
        .groupBy(*keys)
        .agg(
            F.sum("total_price").alias("revenue"),
            count("invoice_date").alias("line_count"),
            count_if(col("new") == "order").alias("order_count"),
            count_if(col("new") == "customer").alias("customer_count"),
        )
        .withColumn("aov", ratio("revenue", "order_count"))
    )


def customer_totals(transactions_df: DataFrame) -> DataFrame:
    """Aggregate lifetime purchase totals per customer."""
    return (
        _add_first_seen_rows(
            ledger(transactions_df),
            ["customer_id"],
            {"order": "invoice_no", "product": "stock_code"},
        )
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            count_if(col("new") == "order").alias("total_orders"),
            F.sum("total_price").alias("total_revenue"),
            F.sum("quantity").alias("total_items"),
            count_if(col("new") == "product").alias("unique_skus"),
        )
        .withColumn(
            "tenure_days", whole_days(col("first_purchase"), col("last_purchase"))
        )
    )


def current_risk(uploads_df: DataFrame) -> DataFrame:
    """Return each customer's latest valid score. A late-arriving score for an older snapshot does not replace it."""
    latest_score = F.max(
        struct("snapshot_date", "received_at", "upload_id", "churn_probability")
    )
    return (
        get_valid_uploads(uploads_df)
        .groupBy("customer_id")
        .agg(latest_score.alias("newest"), count("*").alias("upload_count"))
        .select(
            "customer_id",
            "newest.snapshot_date",
            "newest.churn_probability",
            risk_bucket(col("newest.churn_probability")).alias("risk_bucket"),
            "newest.upload_id",
            "upload_count",
        )
    )


def find_inactivity_gaps(transactions_df: DataFrame, lapse_days: int) -> DataFrame:
    """Return purchase dates with no further purchase within ``lapse_days``, including each customer's latest date.

    The state is each customer's set of purchase dates, bounded by the number of calendar days. Whenever it changes,
    all of that customer's gaps are re-emitted, so a late-arriving line can retract one.
    """
    purchase_date = col("last_purchase_date")
    return_date = col("return_date")
    return (
        transactions_df.groupBy("customer_id")
        .agg(sort_array(collect_set(col("invoice_date").cast("date"))).alias("dates"))
        .select(
            "customer_id",
            "dates",
            posexplode("dates").alias("position", "last_purchase_date"),
        )
        .select(
            "customer_id",
            purchase_date,
            date_add(purchase_date, lapse_days).alias("lapse_date"),
            get("dates", col("position") + 1).alias("return_date"),
        )
        .where(return_date.isNull() | (return_date > col("lapse_date")))
    )


def lapses(stored_gaps_df: DataFrame) -> DataFrame:
    """Return inactivity gaps whose ``lapse_date`` is on or before the latest purchase date across all customers.

    Filtering at read time avoids rewriting rows just because time has advanced.
    """
    as_of_date = stored_gaps_df.agg(F.max("last_purchase_date")).first()[0]
    return stored_gaps_df.where(col("lapse_date") <= lit(as_of_date).cast("date"))


def _add_first_seen_rows(
    lines_df: DataFrame, keys: Sequence[str], distinct_columns: Mapping[str, str]
) -> DataFrame:
    """Add a marker row, labeled in ``new``, the first time each value of ``distinct_columns`` appears in a group.

    Structured Streaming does not support exact distinct counts. Keeping one state entry per value, rather than one
    set per group, spreads the state of a hot customer or country key across all partitions.
    """
    labeled_values = [
        struct(lit(label).alias("new"), col(name).cast("string").alias("value"))
        for label, name in distinct_columns.items()
    ]
    occurrences_df = lines_df.select(*keys, inline(array(*labeled_values))).where(
        col("value").isNotNull()
    )
    return lines_df.unionByName(
        _deduplicate_within_batches(occurrences_df).dropDuplicates(),
        allowMissingColumns=True,
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming deduplication alone would shuffle all copies of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
