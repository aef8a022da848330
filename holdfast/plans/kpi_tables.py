"""Publish the report's aggregate KPIs as small tables, ready for use in a dashboard or spreadsheet.

Customer-level metrics are in ``customer_pages``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import DateLike
from holdfast.kpis import actions as action_kpis
from holdfast.kpis import loyalty, risk, sales, segments, summary, views
from holdfast.kpis.selection import LATEST, Period
from holdfast.sources.schema import cast_decimals_to_double
from holdfast.sources.tables import Table, load, write_table
from holdfast.sources.workspace import releasing_tables

log = logging.getLogger(__name__)


@releasing_tables()
def publish_kpis(
    spark: SparkSession,
    transactions: Table,
    scores: Table,
    actions: Table,
    folder: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    snapshot: DateLike | None = None,
    top_n: int = views.DEFAULT_TOP_N,
) -> dict[str, DataFrame]:
    """Write the KPI tables for one sales period and one snapshot as CSV.

    Trends always cover every snapshot. Tables that depend on an optional column are skipped if it is missing.
    """
    transactions_df, scores_df, actions_df = (
        load(spark, table) for table in (transactions, scores, actions)
    )
    period = Period(start, end)
    view = views.create_single_view(spark, period, snapshot, top_n)
    tables = {
        "report_context": summary.report_context(view, transactions_df, scores_df),
        "executive_summary": summary.executive_summary(
            view, transactions_df, scores_df
        ),
        "monthly_sales": sales.sales_kpis(transactions_df, ["month_start"], period),
        "sales_growth": sales.monthly_growth(transactions_df, period=period),
        "new_customers": loyalty.new_customers(transactions_df, period),
        "repeat_rate": loyalty.repeat_rate(transactions_df, period=period),
        "cohort_retention": loyalty.cohort_retention(transactions_df, period),
        "risk_kpis": risk.risk_kpis(scores_df, snapshot=snapshot or LATEST),
        "risk_trend": risk.risk_trend(scores_df),
        "action_coverage": action_kpis.action_coverage(
            scores_df, actions_df, snapshot=snapshot or LATEST
        ),
        "priority_trend": action_kpis.priority_distribution(actions_df),
        "offer_trend": action_kpis.offer_summary(actions_df),
    }
    if "country" in transactions_df.columns:
        tables["top_countries"] = views.top_countries(transactions_df, view)
        tables["country_risk"] = risk.country_risk(
            scores_df, transactions_df, snapshot or LATEST
        )
    if "stock_code" in transactions_df.columns:
        tables["top_products"] = views.top_products(transactions_df, view)
    if "segment" in scores_df.columns:
        tables["segment_trend"] = segments.segment_mix(scores_df)
        tables["segment_switch_rate"] = segments.segment_switch_rate(scores_df)

    written = {
        name: write_table(cast_decimals_to_double(df), f"{folder}/{name}.csv")
        for name, df in tables.items()
    }
    log.info("Wrote to %s: %s", folder, ", ".join(written))
    return written
