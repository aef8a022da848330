"""Build the four tables for the report's customer page, for all customers or a subset."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.functions.arithmetic import get_sum_function
from holdfast.functions.dates import DateLike
from holdfast.kpis.customers import (
    customer_products,
    customer_profiles,
    customer_revenue_trend,
    with_status_and_summary,
)
from holdfast.sources.tables import Table, load, write_table
from holdfast.sources.workspace import releasing_tables

log = logging.getLogger(__name__)


@releasing_tables()
def publish_customer_pages(
    spark: SparkSession,
    transactions: Table,
    scores: Table,
    folder: str,
    selected: DateLike | None = None,
    customers: Table | None = None,
) -> dict[str, DataFrame]:
    """Write the customer profile, story, revenue trend and products tables as of the ``selected`` date.

    The date defaults to the latest snapshot. ``customers`` is any table with a ``customer_id`` column; if omitted,
    all customers with a purchase or a score are included.
    """
    transactions_df = load(spark, transactions)
    scores_df = load(spark, scores)
    customers_df = None if customers is None else load(spark, customers)
    profile = write_table(
        customer_profiles(transactions_df, scores_df, selected, customers_df),
        f"{folder}/profile",
    )
    detail_tables = {
        "story": with_status_and_summary(profile).select(
            "customer_id", "status", "summary"
        ),
        "revenue_trend": customer_revenue_trend(
            transactions_df, scores_df, selected, customers_df
        ),
        "products": customer_products(
            transactions_df, scores_df, selected, customers_df
        ),
    }
    outputs = {
        "profile": profile,
        **{
            name: write_table(table, f"{folder}/{name}")
            for name, table in detail_tables.items()
        },
    }
    log.info("Wrote to %s: %s", folder, ", ".join(outputs))
    return outputs


def summarize_pages(pages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per published customer, with trend and product totals that should reconcile with the profile."""
    sum_fn = get_sum_function(pages["products"], "revenue")
    trend = pages["revenue_trend"].groupBy("customer_id")
    trend = trend.agg(
        count("*").alias("trend_months"), sum_fn("revenue").alias("trend_revenue")
    )
    products = pages["products"].groupBy("customer_id")
    products = products.agg(
        count("*").alias("product_count"),
        F.sum("units").alias("product_units"),
        sum_fn("revenue").alias("product_revenue"),
    )
    profiles = (
        pages["profile"]
        .drop("segment", "risk_bucket")
        .join(pages["story"], "customer_id")
    )
    summary = profiles.join(trend, "customer_id", "left").join(
        products, "customer_id", "left"
    )
    return summary.fillna(0, ["trend_months", "product_count"])
