"""Churn risk and revenue at risk, computed from scores and decisions with one row per customer and snapshot.

Revenue here is lifetime revenue, which must never be summed across snapshots, so every result is per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    percentile_approx,
    when,
)

from holdfast.functions.arithmetic import change, ratio, get_sum_function
from holdfast.functions.dates import DateLike
from holdfast.functions.formats import format_with_commas, concat_text
from holdfast.functions.rules import is_at_risk
from holdfast.kpis.selection import LATEST, null_safe_join, select_snapshots
from holdfast.operators.dimensions import build_customer_dimension
from holdfast.operators.ranking import compute_exact_quantiles
from holdfast.operators.snapshots import SnapshotDates


def risk_kpis(
    scores: DataFrame, by: Sequence[str] = (), snapshot: DateLike | None = None
) -> DataFrame:
    """Return flagged and at-risk counts, mean and exact median churn probability, revenue at risk and expected loss."""
    keys = ["snapshot_date", *by]
    medians = compute_exact_quantiles(
        select_snapshots(scores, snapshot),
        col("churn_probability"),
        {"median_probability": Fraction(1, 2)},
        keys,
    )
    return null_safe_join(
        _compute_risk_trend(scores, by), medians, keys, "inner"
    ).select(
        *keys,
        "scored_customers",
        "flagged_customers",
        ratio("flagged_customers", "scored_customers").alias("flag_rate"),
        (col("high_customers") + col("medium_customers")).alias("at_risk_customers"),
        "avg_probability",
        "median_probability",
        "revenue",
        "revenue_at_risk",
        "expected_loss",
        "expected_loss_at_risk",
        "revenue_at_risk_change",
    )


def risk_trend(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's mean churn probability, revenue at risk and its change from the table's previous snapshot."""
    return _compute_risk_trend(scores, by).select(
        "snapshot_date",
        *by,
        "avg_probability",
        "revenue_at_risk",
        "previous_snapshot",
        "previous_revenue_at_risk",
        "revenue_at_risk_change",
    )


def country_risk(
    scores: DataFrame, transactions: DataFrame, snapshot: DateLike | None = LATEST
) -> DataFrame:
    """Return risk mix and exposure by current country, which is null for customers with no purchases."""
    countries = build_customer_dimension(transactions).select("customer_id", "country")
    scores_with_country = select_snapshots(scores, snapshot).join(
        countries, "customer_id", "left"
    )
    high, medium, low = (
        col(f"{bucket}_customers") for bucket in ("high", "medium", "low")
    )
    risk_mix = concat_text(
        "High: ",
        format_with_commas(high),
        " | Med: ",
        format_with_commas(medium),
        " | Low: ",
        format_with_commas(low),
    )
    return _aggregate_risk(scores_with_country, ["country"]).select(
        "country",
        "snapshot_date",
        "scored_customers",
        high,
        medium,
        low,
        risk_mix.alias("risk_mix"),
        "revenue_at_risk",
        "expected_loss",
    )


def approximate_median_risk(
    scores: DataFrame, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Estimate each group's median churn probability in one pass, with relative rank error at most ``rank_error``."""
    median = percentile_approx("churn_probability", 0.5, round(1 / rank_error))
    return scores.groupBy("snapshot_date", *by).agg(
        count("*").alias("customer_count"), median.alias("approx_median_probability")
    )


def _aggregate_risk(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    bucket = col("risk_bucket")
    loss = col("expected_loss")
    revenue = col("total_revenue")
    sum_fn = get_sum_function(scores, "total_revenue")
    return scores.groupBy("snapshot_date", *by).agg(
        count("*").alias("scored_customers"),
        count_if(col("churn_flag") == 1).alias("flagged_customers"),
        *(
            count_if(bucket == name).alias(f"{name.lower()}_customers")
            for name in ("High", "Medium", "Low")
        ),
        avg("churn_probability").alias("avg_probability"),
        sum_fn(revenue).alias("revenue"),
        sum_fn(when(is_at_risk(bucket), revenue)).alias("revenue_at_risk"),
        F.sum(loss).alias("expected_loss"),
        F.sum(when(is_at_risk(bucket), loss)).alias("expected_loss_at_risk"),
    )


def _compute_risk_trend(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extend ``_aggregate_risk`` with the previous snapshot's revenue at risk.

    The window runs after aggregation, so each window partition has one row per snapshot.
    """
    snapshot_window = Window.partitionBy(*by).orderBy("snapshot_date")
    in_previous_snapshot = lag("snapshot_date").over(snapshot_window) == col(
        "previous_snapshot"
    )
    return (
        _aggregate_risk(scores, by)
        .withColumn(
            "previous_snapshot", SnapshotDates.of(scores).before(col("snapshot_date"))
        )
        .withColumn(
            "previous_revenue_at_risk",
            when(in_previous_snapshot, lag("revenue_at_risk").over(snapshot_window)),
        )
        .withColumn(
            "revenue_at_risk_change",
            change("revenue_at_risk", "previous_revenue_at_risk"),
        )
    )
