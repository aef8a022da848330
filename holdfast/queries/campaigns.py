"""Churn decision and campaign action queries for external scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.playbook import PLAY_COLUMNS
from holdfast.kpis import actions as action_kpis
from holdfast.operators import campaigns, decisions
from holdfast.operators.decisions import SCORE_COLUMNS, TARGET_FLAG_COLUMN
from holdfast.operators.skew import with_group_aggregates
from holdfast.operators.snapshots import filter_to_snapshot, latest_snapshot
from holdfast.operators.uploads import parse_uploads
from holdfast.plans.stages import (
    build_actions,
    export_history,
    extract_snapshot,
    extract_targets,
)
from holdfast.queries.inputs import read_external_scores, read_source
from holdfast.sources.schema import (
    SNAPSHOT_KEY,
    cast_decimals_to_double,
    existing_columns,
)
from holdfast.sources.tables import with_record_numbers
from holdfast.sources.workspace import scratch_path

# Maximum rank error of the approximate tier cutoffs, as a fraction of the row count.
TIER_RANK_ERROR = 0.0001

_FLAG_COLUMNS = ("risk_bucket", "dynamic_threshold", "churn_flag")
_TIER_COLUMNS = ("revenue", "low_cut", "high_cut", "value_tier")
_PLAN_COLUMNS = ("value_tier", "priority", *PLAY_COLUMNS, "budget_suggestion")


def churn_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk bucket, threshold, churn flag, expected loss and target list flag for each score."""
    return _load_decisions(spark, data_dir).select(
        *SCORE_COLUMNS, *_FLAG_COLUMNS, "expected_loss", TARGET_FLAG_COLUMN
    )


def tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag uploaded scores using the supplied value tier's threshold, or the segment's if the tier is unknown."""
    uploads_df = parse_uploads(read_source(spark, data_dir, "score_uploads")).dropna(
        subset=SCORE_COLUMNS
    )
    return decisions.assess_risk(uploads_df).select(
        "upload_id", *SCORE_COLUMNS, *_FLAG_COLUMNS, "expected_loss"
    )


def capacity_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected loss covered by contacting 5% to 30% of customers, for outreach capacity planning."""
    return decisions.compute_capacity_coverage(read_external_scores(spark, data_dir))


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three value tiers using exact revenue quantiles over the full score history."""
    return campaigns.assign_value_tiers(read_external_scores(spark, data_dir)).select(
        *SNAPSHOT_KEY, *_TIER_COLUMNS
    )


def approx_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign value tiers using approximate quantiles, which need only one pass."""
    return campaigns.assign_value_tiers(
        read_external_scores(spark, data_dir), TIER_RANK_ERROR
    ).select(*SNAPSHOT_KEY, *_TIER_COLUMNS)


def campaign_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full action history: tier, priority, playbook action and budget for each score."""
    return cast_decimals_to_double(
        build_actions(
            spark, _load_decisions(spark, data_dir), scratch_path(spark, "actions")
        )
    )


def campaign_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier, priority and suggested budget for each score."""
    actions_df = campaigns.build_campaign_actions(
        decisions.assess_risk(read_external_scores(spark, data_dir))
    )
    return actions_df.select(
        *SNAPSHOT_KEY, "value_tier", "priority", "budget_suggestion"
    )


def campaign_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions for customers who are both on the target list and flagged for churn."""
    output_path = scratch_path(spark, "action_list")
    actions_df = build_actions(
        spark,
        _load_decisions(spark, data_dir),
        output_path,
        only_flagged=True,
        only_action_list=True,
    )
    return actions_df.select(
        *SCORE_COLUMNS, "risk_bucket", "expected_loss", *_PLAN_COLUMNS
    )


def campaign_actions_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the playbook to uploads where only the customer, date and probability columns are trusted."""
    minimal_df = read_source(spark, data_dir, "score_uploads").select(
        "upload_id", *SCORE_COLUMNS
    )
    return campaigns.build_campaign_actions(
        parse_uploads(minimal_df), keep=["upload_id"]
    )


def campaign_actions_given_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the playbook to uploads that include tiers, recency and order counts but no revenue."""
    actions_df = campaigns.build_campaign_actions(
        parse_uploads(read_source(spark, data_dir, "score_uploads")), keep=["upload_id"]
    )
    return actions_df.select("upload_id", *SNAPSHOT_KEY, "churn_flag", *_PLAN_COLUMNS)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot's scores and decisions to CSV."""
    decisions_df, snapshot = _load_latest_decisions(spark, data_dir)
    return extract_snapshot(
        spark, decisions_df, scratch_path(spark, "latest_scores.csv"), snapshot
    )


def ops_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot's top 15% of customers by expected loss to CSV."""
    decisions_df, snapshot = _load_latest_decisions(spark, data_dir)
    return extract_targets(
        spark, decisions_df, scratch_path(spark, "ops_targets.csv"), snapshot
    )


def latest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot of the stored action history to CSV."""
    return extract_snapshot(
        spark,
        campaign_actions(spark, data_dir),
        scratch_path(spark, "latest_actions.csv"),
    )


def score_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scores and decisions to CSV in snapshot order and read them back with record numbers."""
    decisions_df = _load_decisions(spark, data_dir)
    export_df = decisions_df.select(
        *existing_columns(decisions_df, campaigns.ACTION_COLUMNS)
    )
    records_df = with_record_numbers(
        export_history(spark, export_df, scratch_path(spark, "score_history.csv"))
    )
    with_first_record_df = with_group_aggregates(
        records_df,
        ["snapshot_date"],
        "record_no",
        snapshot_first_record=F.min("record_no"),
    )
    return cast_decimals_to_double(
        with_first_record_df.select(*records_df.columns, "snapshot_first_record")
    )


def campaign_offer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize budget and expected loss per playbook action and snapshot."""
    return action_kpis.offer_summary(
        campaigns.build_campaign_actions(_load_decisions(spark, data_dir))
    )


def action_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action coverage of scored and at-risk customers, per snapshot and action mode."""
    decisions_df = _load_decisions(spark, data_dir)
    return action_kpis.action_coverage(
        decisions_df, campaigns.build_campaign_actions(decisions_df)
    )


def priority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the priority distribution (P1 to P4) of customers with an action, per snapshot and action mode."""
    return action_kpis.priority_distribution(
        campaigns.build_campaign_actions(_load_decisions(spark, data_dir))
    )


def action_list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's action list flag, count and last listed date, to identify over-contacted customers."""
    return action_kpis.action_list_membership(
        campaigns.build_campaign_actions(_load_decisions(spark, data_dir))
    )


def _load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.compute_churn_decisions(read_external_scores(spark, data_dir))


def _load_latest_decisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, date | None]:
    """Return the latest snapshot's decisions and its date.

    Decisions are independent across snapshots, so only the latest is read and ranked.
    """
    scores_df = read_external_scores(spark, data_dir)
    snapshot = latest_snapshot(scores_df)
    decisions_df = decisions.compute_churn_decisions(
        filter_to_snapshot(scores_df, snapshot)
    )
    return (
        decisions_df.select(*existing_columns(decisions_df, campaigns.ACTION_COLUMNS)),
        snapshot,
    )
