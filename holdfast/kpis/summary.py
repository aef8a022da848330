"""Report headers: each saved view's resolved filters, and the KPIs for its sales period and risk snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from holdfast.functions.arithmetic import zero_if_null, ratio, get_sum_function
from holdfast.functions.dates import year_month
from holdfast.functions.formats import (
    compact_money,
    format_long_date,
    percent,
    concat_text,
)
from holdfast.functions.rules import is_at_risk
from holdfast.kpis.views import sales_by_view
from holdfast.operators.calendars import SalesDateRange
from holdfast.operators.decisions import TARGET_FLAG_COLUMN
from holdfast.operators.snapshots import SnapshotDates


def report_context(
    views: DataFrame, transactions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Resolve each view's dates and labels, clamping its period to the date range of the sales history."""
    date_range = SalesDateRange.of(transactions)
    snapshots = SnapshotDates.of(scores)
    start = greatest("period_start", date_range.first_day)
    end = least("period_end", date_range.last_day)
    has_overlap = date_range.last_day.isNotNull() & (start <= end)
    is_single_month = has_overlap & (year_month(start) == year_month(end))
    snapshot = coalesce("snapshot_date", snapshots.latest)
    return views.select(
        "view_id",
        date_range.last_day.alias("latest_date"),
        when(has_overlap & (start == end), start)
        .otherwise(date_range.last_day)
        .alias("selected_date"),
        when(
            has_overlap,
            concat_text(format_long_date(start), " – ", format_long_date(end)),
        ).alias("sales_period"),
        when(is_single_month, year_month(start))
        .otherwise("multiple periods")
        .alias("period_label"),
        snapshot.alias("selected_snapshot"),
        format_long_date(snapshot).alias("snapshot_text"),
        snapshots.before(snapshot).alias("previous_snapshot"),
        coalesce(year_month(col("snapshot_date")), lit("latest snapshot")).alias(
            "snapshot_label"
        ),
    )


def executive_summary(
    views: DataFrame, transactions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return sales for each view's period, risk and top-list coverage for its snapshot, and a text summary."""
    risk_totals = (
        scores.where(is_at_risk(col("risk_bucket")))
        .groupBy(col("snapshot_date").alias("selected_snapshot"))
        .agg(
            count("*").alias("at_risk"),
            count_if(col(TARGET_FLAG_COLUMN) == 1).alias("listed"),
            get_sum_function(scores, "total_revenue")("total_revenue").alias(
                "revenue_at_risk"
            ),
        )
    )
    order_count = zero_if_null("order_count")
    at_risk_count = zero_if_null("at_risk")
    coverage = ratio("listed", "at_risk", otherwise=0)
    revenue_text = compact_money(col("revenue"))
    risk_text = compact_money(col("revenue_at_risk"))
    narrative = format_string(
        "Sales (%s): %s from %s orders. "
        "Risk (%s): %s customers at risk, with %s at stake; the top list covers %s of them.",
        col("period_label"),
        coalesce(revenue_text, lit("no revenue")),
        order_count,
        col("snapshot_label"),
        at_risk_count,
        coalesce(risk_text, lit("no revenue")),
        percent(coverage),
    )
    return (
        report_context(views, transactions, scores)
        .join(sales_by_view(transactions, views), "view_id", "left")
        .join(risk_totals, "selected_snapshot", "left")
        .select(
            "view_id",
            "revenue",
            order_count.alias("order_count"),
            "selected_snapshot",
            at_risk_count.alias("at_risk_customers"),
            "revenue_at_risk",
            coverage.alias("at_risk_coverage"),
            revenue_text.alias("revenue_text"),
            risk_text.alias("risk_revenue_text"),
            narrative.alias("narrative"),
        )
    )
