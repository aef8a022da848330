"""Point-in-time features and churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import DateLike
from holdfast.operators import labels, lifetime, profiling
from holdfast.operators.features import compute_customer_features as monthly_features
from holdfast.operators.features import compute_point_in_time_features
from holdfast.operators.segments import segments_from_features
from holdfast.plans.stages import build_features, build_labels
from holdfast.queries.inputs import sales, read_source
from holdfast.sources.schema import SNAPSHOT_KEY, cast_decimals_to_double
from holdfast.sources.workspace import scratch_path

COMPARED_WINDOWS = (30, 60, 90, 180)


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases into orders with their timestamp, revenue, item count and distinct product count."""
    return cast_decimals_to_double(lifetime.aggregate_orders(sales(spark, data_dir)))


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime purchase totals, recency and tenure at every month-end."""
    return cast_decimals_to_double(
        lifetime.compute_lifetime_features(sales(spark, data_dir))
    )


def net_lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals net of returns from all invoice lines, ignoring product codes."""
    return cast_decimals_to_double(
        lifetime.compute_lifetime_features(
            read_source(spark, data_dir, "invoice_lines").drop("stock_code")
        )
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly feature table: lifetime totals, basket metrics, order cadence and 30/90-day activity."""
    return cast_decimals_to_double(
        build_features(spark, sales(spark, data_dir), scratch_path(spark, "features"))
    )


def features_backfill(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2024-01-15",
    end: DateLike = "2025-05-10",
) -> DataFrame:
    """Backfill features for a range of months, using each customer's full history for basket and cadence metrics."""
    output_path = scratch_path(spark, "features")
    return cast_decimals_to_double(
        build_features(
            spark, sales(spark, data_dir), output_path, start, end, lookback_days=0
        )
    )


def features_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for the requested customers and dates, which need not be month-ends."""
    return cast_decimals_to_double(
        compute_point_in_time_features(
            sales(spark, data_dir), read_source(spark, data_dir, "customer_lookups")
        )
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer snapshot as churned if it was followed by 90 days without a purchase."""
    purchases_df = sales(spark, data_dir)
    features_df = build_features(spark, purchases_df, scratch_path(spark, "features"))
    labeled_df = build_labels(
        spark, purchases_df, features_df, scratch_path(spark, "labeled")
    )
    return labeled_df.select(
        *SNAPSHOT_KEY, "total_orders", "recency_days", "churn_label"
    )


def churn_labels_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label only customers with a purchase in the last 90 days, so long-inactive ones do not dominate training."""
    purchases_df = sales(spark, data_dir)
    active_df = labels.filter_active_customers(
        monthly_features(purchases_df), "orders_last_90d"
    )
    return labels.with_churn_labels(
        active_df.select(*SNAPSHOT_KEY, "orders_last_90d"), purchases_df
    )


def label_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's churn rate across label window lengths."""
    purchases_df = sales(spark, data_dir)
    population_df = lifetime.compute_lifetime_features(
        purchases_df, count_products=False
    )
    return labels.compute_churn_rates_by_window(
        population_df, purchases_df, COMPARED_WINDOWS
    )


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row, customer and month counts and label coverage to reconcile the four preparation stages."""
    purchases_df = sales(spark, data_dir)
    features_df = build_features(spark, purchases_df, scratch_path(spark, "features"))
    return profiling.summarize_stages(
        {
            "transactions": purchases_df,
            "features": features_df,
            "labeled": labels.with_churn_labels(features_df, purchases_df),
            "segments": segments_from_features(features_df),
        }
    )
