"""Report queries combining sales and score snapshots: saved views, customer profiles and their star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.functions.dates import DateLike
from holdfast.kpis import customers, summary
from holdfast.operators.decisions import assess_risk, compute_churn_decisions
from holdfast.plans.customer_pages import summarize_pages, publish_customer_pages
from holdfast.plans.report_model import refresh_report_model
from holdfast.queries.inputs import read_external_scores, sales, read_source
from holdfast.sources.schema import cast_decimals_to_double
from holdfast.sources.workspace import scratch_path

DEFAULT_SELECTED_DATE = "2024-12-15"


def report_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report's fact and dimension tables, and count fact rows with no matching dimension row."""
    decisions = compute_churn_decisions(read_external_scores(spark, data_dir))
    return refresh_report_model(
        spark, sales(spark, data_dir), decisions, scratch_path(spark, "report_model")
    )


def report_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the dates and display labels for each saved view."""
    views = read_source(spark, data_dir, "report_views")
    return summary.report_context(
        views, sales(spark, data_dir), read_external_scores(spark, data_dir)
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, revenue at risk, target list coverage and a short narrative for each saved view."""
    views = read_source(spark, data_dir, "report_views")
    decisions = compute_churn_decisions(read_external_scores(spark, data_dir))
    return cast_decimals_to_double(
        summary.executive_summary(views, sales(spark, data_dir), decisions)
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested customer's purchase metrics and churn risk as of their effective snapshot."""
    return cast_decimals_to_double(
        _build_profiles(spark, data_dir).drop("segment", "risk_bucket")
    )


def customer_360_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data status and a one-line summary for each customer lookup."""
    return customers.with_status_and_summary(_build_profiles(spark, data_dir)).select(
        "lookup_id", "status", "summary"
    )


def customer_revenue_trend(
    spark: SparkSession, data_dir: str, selected: DateLike = DEFAULT_SELECTED_DATE
) -> DataFrame:
    """Return each customer's monthly revenue up to their effective snapshot."""
    scores = read_external_scores(spark, data_dir)
    return cast_decimals_to_double(
        customers.customer_revenue_trend(sales(spark, data_dir), scores, selected)
    )


def customer_products(
    spark: SparkSession, data_dir: str, selected: DateLike = DEFAULT_SELECTED_DATE
) -> DataFrame:
    """Aggregate each customer's purchases by product up to their effective snapshot."""
    scores = read_external_scores(spark, data_dir)
    return cast_decimals_to_double(
        customers.customer_products(sales(spark, data_dir), scores, selected)
    )


def customer_360_publish(
    spark: SparkSession, data_dir: str, selected: DateLike = DEFAULT_SELECTED_DATE
) -> DataFrame:
    """Publish and summarize pages for all customers at the latest snapshot and requested customers at ``selected``."""
    purchases = sales(spark, data_dir)
    scores = assess_risk(read_external_scores(spark, data_dir))

    def publish(scope: str, *selection) -> DataFrame:
        pages = publish_customer_pages(
            spark, purchases, scores, scratch_path(spark, scope), *selection
        )
        return summarize_pages(pages).select(lit(scope).alias("scope"), "*")

    lookups = read_source(spark, data_dir, "customer_lookups")
    return cast_decimals_to_double(
        publish("all").unionByName(publish("chosen", selected, lookups))
    )


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = assess_risk(read_external_scores(spark, data_dir))
    lookups = read_source(spark, data_dir, "customer_lookups")
    return customers.customer_360(sales(spark, data_dir), scores, lookups)
