"""Lifetime purchase totals.

Distinct counts reduce to sums, because each invoice or product is counted only at its first occurrence per customer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from holdfast.functions.arithmetic import zero_if_null, get_sum_function
from holdfast.functions.dates import DateLike, first_seen_on, whole_days
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.cleaning import ledger
from holdfast.operators.joins import CustomerSkewStats
from holdfast.operators.totals import compute_monthly_totals
from holdfast.sources.schema import SNAPSHOT_KEY, existing_columns

LIFETIME_COLUMNS = (
    "first_purchase",
    "last_purchase",
    "total_orders",
    "total_revenue",
    "total_items",
    "unique_skus",
    "recency_days",
    "tenure_days",
)


def compute_lifetime_features(
    transactions: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    count_products: bool = True,
) -> DataFrame:
    """Compute cumulative totals per customer and month-end, from their first purchase onward.

    ``unique_skus`` requires an extra shuffle; set ``count_products=False`` to skip it if the column is not needed.
    """
    lines = ledger(transactions)
    deltas = compute_lifetime_deltas(lines)
    if count_products:
        product_deltas = (
            _first_product_purchases(lines)
            .withColumn("day", first_seen_on(col("invoice_date")))
            .drop("invoice_date")
        )
        deltas = deltas.unionByName(product_deltas, allowMissingColumns=True)
        deltas = deltas.withColumn("unique_skus", zero_if_null("unique_skus"))
    features = with_recency_and_tenure(
        compute_monthly_totals(deltas, SalesDateRange.of(lines).months(start, end))
    )
    return features.select(*SNAPSHOT_KEY, *existing_columns(features, LIFETIME_COLUMNS))


def compute_lifetime_deltas(
    lines: DataFrame, counts_from: Callable[[Column], Column] = first_seen_on
) -> DataFrame:
    """Compute a delta for each line and new invoice. ``counts_from`` maps its timestamp to an effective date."""
    event_time = col("invoice_date")
    line_deltas = lines.select(
        "customer_id",
        event_time,
        event_time.alias("first_purchase"),
        event_time.alias("last_purchase"),
        col("total_price").alias("total_revenue"),
        col("quantity").alias("total_items"),
    )
    deltas = line_deltas.unionByName(
        _first_occurrence_deltas(lines, "invoice_no", "total_orders"),
        allowMissingColumns=True,
    )
    return deltas.withColumn("day", counts_from(event_time)).drop("invoice_date")


def _first_product_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's first purchase of each product. Without ``stock_code``, every line counts as a product.

    Only skewed customers repeat products enough to benefit from map-side aggregation; for the rest it wastes memory.
    """
    if "stock_code" not in lines.columns:
        return lines.select("customer_id", "invoice_date", lit(1).alias("unique_skus"))
    skew_stats = CustomerSkewStats.of(lines)
    non_skewed_deltas = _first_occurrence_deltas(
        skew_stats.gather_light(lines), "stock_code", "unique_skus"
    )
    if not skew_stats.heavy:
        return non_skewed_deltas
    return non_skewed_deltas.union(
        _first_occurrence_deltas(
            lines.where(skew_stats.is_heavy), "stock_code", "unique_skus"
        )
    )


def with_recency_and_tenure(totals: DataFrame) -> DataFrame:
    """Add the days since the last purchase (recency) and between the first and last purchases (tenure)."""
    return totals.withColumns(
        {
            "recency_days": whole_days(col("last_purchase"), col("snapshot_date")),
            "tenure_days": whole_days(col("first_purchase"), col("last_purchase")),
        }
    )


def aggregate_orders(transactions: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and invoice, using the earliest line's timestamp as the order date."""
    lines = ledger(transactions)
    product_count = (
        count_distinct("stock_code") if "stock_code" in lines.columns else count("*")
    )
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("order_date"),
        get_sum_function(lines, "total_price")("total_price").alias("order_revenue"),
        F.sum("quantity").alias("order_items"),
        product_count.alias("order_unique_skus"),
        count("*").alias("line_count"),
    )


def _first_occurrence_deltas(
    lines: DataFrame, key_column: str, count_column: str
) -> DataFrame:
    return (
        lines.where(col(key_column).isNotNull())
        .groupBy("customer_id", key_column)
        .agg(F.min("invoice_date").alias("invoice_date"))
        .select("customer_id", "invoice_date", lit(1).alias(count_column))
    )
