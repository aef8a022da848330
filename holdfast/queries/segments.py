"""Queries for RFM segmentation and segment metrics, computed from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.kpis import segments as segment_kpis
from holdfast.operators import segments
from holdfast.operators.decisions import SCORE_COLUMNS, assess_risk, with_segments
from holdfast.plans.stages import build_segments
from holdfast.queries.inputs import read_external_scores, sales, read_source
from holdfast.sources.schema import cast_decimals_to_double
from holdfast.sources.workspace import scratch_path


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM quintile scores and segment at every month-end."""
    return cast_decimals_to_double(
        build_segments(spark, sales(spark, data_dir), scratch_path(spark, "segments"))
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly RFM scores and segments from approximate quintile boundaries to avoid ranking large snapshots."""
    return cast_decimals_to_double(
        segments.approximate_rfm_segments(sales(spark, data_dir)).drop("year_month")
    )


def rfm_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest month-end RFM segments from ``orders``, mapping its columns and rounding amounts to cents."""
    orders = read_source(spark, data_dir, "orders").withColumn(
        "amount", F.round("o_totalprice", 2)
    )
    rfm_scores = segments.rfm_snapshot(
        orders,
        customer_column="o_custkey",
        date_column="o_orderdate",
        invoice_column="o_orderkey",
        amount_column="amount",
    )
    return cast_decimals_to_double(rfm_scores.drop("year_month"))


def rfm_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and lifetime revenue per segment at the latest month-end."""
    return cast_decimals_to_double(
        segment_kpis.segment_revenue(segments.rfm_snapshot(sales(spark, data_dir)))
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and revenue by segment transition between consecutive month-ends."""
    return cast_decimals_to_double(
        segment_kpis.segment_transitions(segments.rfm_segments(sales(spark, data_dir)))
    )


def segment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive churn flags for external scores using computed RFM segments instead of the manually assigned ones."""
    enriched_scores = with_segments(
        read_external_scores(spark, data_dir),
        segments.rfm_segments(sales(spark, data_dir)),
    )
    flagged_scores = assess_risk(enriched_scores).select(
        *SCORE_COLUMNS, *segments.RFM_COLUMNS, "dynamic_threshold", "churn_flag"
    )
    return cast_decimals_to_double(flagged_scores)
