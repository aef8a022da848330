"""Dimension tables and metrics derived from sales transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.kpis import loyalty, views
from holdfast.kpis.sales import (
    approximate_reach,
    daily_growth,
    monthly_growth,
    sales_kpis_by_grain,
)
from holdfast.operators import dimensions
from holdfast.queries.inputs import sales, read_source
from holdfast.sources.schema import cast_decimals_to_double


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with first purchase date, acquisition cohort and current country."""
    return dimensions.build_customer_dimension(sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from sales, leaving ambiguous descriptions null."""
    return dimensions.build_product_dimension(sales(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the sales history."""
    return dimensions.build_date_dimension(sales(spark, data_dir))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-end snapshot dimension with customer counts and a flag for observable labels."""
    return dimensions.build_snapshot_dimension(sales(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders, customers and their ratios by month and country, with subtotals and a grand total."""
    return cast_decimals_to_double(sales_kpis_by_grain(sales(spark, data_dir)))


def approx_sales_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers and orders by country, avoiding expensive exact counts."""
    return cast_decimals_to_double(approximate_reach(sales(spark, data_dir)))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and orders with month-over-month and year-over-year growth."""
    return cast_decimals_to_double(monthly_growth(sales(spark, data_dir)))


def sales_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily revenue and orders with the same day one month and one year earlier."""
    return cast_decimals_to_double(daily_growth(sales(spark, data_dir), by=["country"]))


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers acquired in the trailing twelve months for each day."""
    return loyalty.new_customers(sales(spark, data_dir))


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of active customers with at least two orders, over a trailing 90-day window."""
    return loyalty.repeat_rate(sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and revenue by acquisition cohort and activity month."""
    return cast_decimals_to_double(loyalty.cohort_retention(sales(spark, data_dir)))


def cohort_retention_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention within each saved view's period, using the full cohort size as the denominator."""
    report_views = read_source(spark, data_dir, "report_views")
    return cast_decimals_to_double(
        loyalty.cohort_retention_by_view(sales(spark, data_dir), report_views)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by customer movement: new, returning, growing, shrinking, steady or silent."""
    return cast_decimals_to_double(loyalty.revenue_bridge(sales(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top countries by revenue in each saved view's period."""
    return cast_decimals_to_double(
        views.top_countries(
            sales(spark, data_dir), read_source(spark, data_dir, "report_views")
        )
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products by revenue in each saved view's period."""
    return cast_decimals_to_double(
        views.top_products(
            sales(spark, data_dir), read_source(spark, data_dir, "report_views")
        )
    )
