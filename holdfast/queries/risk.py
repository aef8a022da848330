"""Snapshot-level metrics for churn risk and manually assigned segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.kpis import risk, segments
from holdfast.operators.decisions import assess_risk
from holdfast.queries.inputs import read_external_scores, sales
from holdfast.sources.schema import cast_decimals_to_double


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged and at-risk counts, median churn probability, revenue at risk and expected loss per snapshot."""
    return cast_decimals_to_double(risk.risk_kpis(_scores(spark, data_dir)))


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean churn probability, revenue at risk and its change since the previous snapshot."""
    return cast_decimals_to_double(
        risk.risk_trend(_scores(spark, data_dir), by=["segment"])
    )


def country_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk bucket distribution and revenue at risk by country at the latest snapshot."""
    return cast_decimals_to_double(
        risk.country_risk(_scores(spark, data_dir), sales(spark, data_dir))
    )


def approx_median_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median churn probability per segment and snapshot."""
    return risk.approximate_median_risk(_scores(spark, data_dir), by=["segment"])


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count, customer share, lifetime revenue and mean recency per segment and snapshot."""
    return cast_decimals_to_double(segments.segment_mix(_scores(spark, data_dir)))


def segment_switch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers whose segment changed since the previous snapshot."""
    return segments.segment_switch_rate(_scores(spark, data_dir))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_normalized_segments(
        assess_risk(read_external_scores(spark, data_dir))
    )
