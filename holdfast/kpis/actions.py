"""Coverage, priority and cost metrics for campaign actions.

The ``all`` action mode counts every customer with an action; ``top`` counts only those on the top list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, rint, when

from holdfast.functions.arithmetic import zero_if_null, ratio
from holdfast.functions.dates import DateLike
from holdfast.functions.rules import is_at_risk
from holdfast.kpis.selection import select_snapshots
from holdfast.operators.decisions import TARGET_FLAG_COLUMN

ACTION_MODES = ("all", "top")


def action_coverage(
    scores_df: DataFrame,
    actions_df: DataFrame,
    modes: Sequence[str] = ACTION_MODES,
    snapshot: DateLike | None = None,
) -> DataFrame:
    """Compute action coverage of scored and at-risk customers, per snapshot and mode.

    ``actions_df`` may be pre-filtered. It already includes each score's risk bucket, so no row-level join is needed.
    """
    at_risk = is_at_risk(col("risk_bucket"))
    is_listed = _matches_mode(lit("top"))
    score_counts_df = (
        select_snapshots(scores_df, snapshot)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("scored_customers"),
            count_if(at_risk).alias("at_risk_customers"),
        )
    )
    action_counts_df = actions_df.groupBy("snapshot_date").agg(
        count("action").alias("with_action"),
        count_if(is_listed).alias("listed"),
        count_if(is_listed & at_risk).alias("listed_at_risk"),
    )
    mode_count = zero_if_null(
        when(col("action_mode") == "top", col("listed")).otherwise(col("with_action"))
    )
    return _explode_modes(
        score_counts_df.join(action_counts_df, "snapshot_date", "left"), modes
    ).select(
        "snapshot_date",
        "action_mode",
        "scored_customers",
        mode_count.alias("action_customers"),
        ratio(mode_count, "scored_customers", otherwise=0).alias("action_coverage"),
        zero_if_null("listed").alias("listed_customers"),
        "at_risk_customers",
        zero_if_null("listed_at_risk").alias("listed_at_risk"),
        ratio("listed_at_risk", "at_risk_customers", otherwise=0).alias(
            "at_risk_coverage"
        ),
    )


def priority_distribution(
    actions_df: DataFrame,
    modes: Sequence[str] = ACTION_MODES,
    snapshot: DateLike | None = None,
) -> DataFrame:
    """Compute the count and share of customers with an action at each priority, per snapshot and mode."""
    snapshot_mode_window = Window.partitionBy("snapshot_date", "action_mode")
    return (
        _explode_modes(select_snapshots(actions_df, snapshot), modes)
        .where(_matches_mode(col("action_mode")))
        .groupBy("snapshot_date", "action_mode", "priority")
        .agg(count("*").alias("customer_count"))
        .withColumn(
            "action_customers", F.sum("customer_count").over(snapshot_mode_window)
        )
        .withColumn("priority_share", ratio("customer_count", "action_customers"))
    )


def action_list_membership(
    actions_df: DataFrame,
    group_cols: Sequence[str] = ("customer_id",),
    modes: Sequence[str] = ACTION_MODES,
) -> DataFrame:
    """Return the action list membership flag, listed row count and last listed snapshot date per group and mode."""
    is_listed = _matches_mode(col("action_mode"))
    return (
        _explode_modes(actions_df, modes)
        .groupBy(*group_cols, "action_mode")
        .agg(
            (count_if(is_listed) > 0).cast("int").alias("in_action_list"),
            count_if(is_listed).alias("listed_rows"),
            F.max(when(is_listed, col("snapshot_date"))).alias("last_listed"),
        )
    )


def offer_summary(actions_df: DataFrame) -> DataFrame:
    """Aggregate customer count, budget and expected loss per snapshot and play, plus the top list count and budget."""
    is_listed = _matches_mode(lit("top"))
    budget_cents = rint(col("budget_suggestion") * 100).cast("long")
    return actions_df.groupBy("snapshot_date", "action", "offer_type").agg(
        count("*").alias("customer_count"),
        (F.sum(budget_cents) / 100).alias("total_budget"),
        F.sum("expected_loss").alias("expected_loss"),
        count_if(is_listed).alias("top_customer_count"),
        (zero_if_null(F.sum(when(is_listed, budget_cents))) / 100).alias("top_budget"),
    )


def _matches_mode(mode: Column) -> Column:
    return when(mode == "top", col(TARGET_FLAG_COLUMN) == 1).otherwise(
        col("action").isNotNull()
    )


def _explode_modes(df: DataFrame, modes: Sequence[str]) -> DataFrame:
    if not modes or not set(modes) <= set(ACTION_MODES):
        raise ValueError(f"Action modes must be among {ACTION_MODES}, not {modes!r}")
    return df.withColumn("action_mode", explode(lit(list(modes))))
