"""Campaign actions derived from churn scores: value tier, priority, play and budget for each customer snapshot."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from holdfast.functions import playbook
from holdfast.functions.parsing import null_if_empty, finite_or_default, strip
from holdfast.functions.rules import (
    DEFAULT_THRESHOLD,
    UNKNOWN_TIER,
    bare_score_bucket,
    get_fallback_threshold,
    value_tier,
)
from holdfast.operators.decisions import SCORE_COLUMNS, TARGET_FLAG_COLUMN
from holdfast.operators.ranking import compute_exact_quantiles
from holdfast.sources.schema import (
    canonicalize_columns,
    first_existing_column,
    existing_columns,
    require_columns,
)

# Revenue quantiles at which the Mid Value and High Value tiers start.
TIER_QUANTILES = {"low_cut": Fraction("0.33"), "high_cut": Fraction("0.66")}

ACTION_COLUMNS = (
    "customer_id",
    "snapshot_date",
    "churn_label",
    "churn_probability",
    "risk_bucket",
    "dynamic_threshold",
    "churn_flag",
    "expected_loss",
    TARGET_FLAG_COLUMN,
    "total_revenue",
    "total_orders",
    "recency_days",
    "tenure_days",
    "segment",
    "rfm_score",
    "value_tier",
    "priority",
    *playbook.PLAY_COLUMNS,
    "budget_suggestion",
)


def build_campaign_actions(
    scores: DataFrame,
    only_flagged: bool = False,
    only_action_list: bool = False,
    keep: Sequence[str] = (),
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the playbook action for each score. Only customer, snapshot date and probability are required.

    Optional columns are used if present, and otherwise derived or treated as 0. Both filters run after tier
    assignment, so they do not affect tiers. ``keep`` lists extra columns to pass through. ``arrange`` can repartition
    or sort the rows before the playbook's text columns are added, which double the row size.
    """
    scores = canonicalize_columns(scores)
    require_columns(
        scores, SCORE_COLUMNS + [TARGET_FLAG_COLUMN] * only_action_list, "scores"
    )
    tiered = _with_value_tier(_complete(scores))
    if only_action_list:
        tiered = tiered.where(col(TARGET_FLAG_COLUMN) == 1)
    if only_flagged:
        tiered = tiered.where(col("churn_flag") == 1)
    actions = _with_playbook_actions(arrange(tiered) if arrange else tiered)
    return actions.select(*keep, *existing_columns(actions, ACTION_COLUMNS))


def assign_value_tiers(scores: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Add ``value_tier``, the underlying ``revenue`` (null as 0) and the two cutoffs, computed across all snapshots.

    The cutoffs are exact by default. A non-zero ``rank_error`` (a fraction of the rows) approximates them in one pass.
    """
    require_columns(scores, ["total_revenue"], "scores")
    revenue = finite_or_default(col("total_revenue"))
    if rank_error:
        quantiles = [float(quantile) for quantile in TIER_QUANTILES.values()]
        cutoff_values = scores.agg(
            percentile_approx(revenue, quantiles, round(1 / rank_error))
        ).first()[0]
    else:
        cutoff_values = compute_exact_quantiles(scores, revenue, TIER_QUANTILES).first()
    cutoffs = {
        name: lit(cutoff).cast("double")
        for name, cutoff in zip(TIER_QUANTILES, cutoff_values or (None, None))
    }
    with_cutoffs = scores.withColumns({"revenue": revenue, **cutoffs})
    return with_cutoffs.withColumn(
        "value_tier", value_tier(col("revenue"), *cutoffs.values())
    )


def _complete(scores: DataFrame) -> DataFrame:
    """Add the risk bucket, threshold and churn flag columns if missing. Each depends on the previous one."""
    probability = finite_or_default(col("churn_probability"))
    fallbacks = {
        "risk_bucket": bare_score_bucket(probability),
        "dynamic_threshold": get_fallback_threshold(col("risk_bucket")),
        "churn_flag": (
            probability
            >= finite_or_default(col("dynamic_threshold"), DEFAULT_THRESHOLD)
        ).cast("int"),
    }
    for name, fallback in fallbacks.items():
        if name not in scores.columns:
            scores = scores.withColumn(name, fallback)
    return scores


def _with_value_tier(scores: DataFrame) -> DataFrame:
    """Keep the existing value tiers if any row has one; otherwise derive them from ``total_revenue``, if present."""
    existing_tier = null_if_empty(
        first_existing_column(scores, "value_tier").cast("string")
    )
    if (
        "total_revenue" in scores.columns
        and scores.where(existing_tier.isNotNull()).isEmpty()
    ):
        return assign_value_tiers(scores)
    return scores.withColumn("value_tier", coalesce(existing_tier, lit(UNKNOWN_TIER)))


def _with_playbook_actions(scores: DataFrame) -> DataFrame:
    tier = col("value_tier")
    segment = first_existing_column(scores, "segment")
    # Add these as columns so that each is evaluated once, however many rules reference it.
    rule_inputs = {
        "chance": finite_or_default(col("churn_probability")),
        "flagged": finite_or_default(col("churn_flag")) == 1,
        "valuable": playbook.is_high_value(tier, strip(segment)),
    }
    probability, is_flagged, is_high_value = map(col, rule_inputs)
    recency = finite_or_default(
        first_existing_column(scores, "recency_days", "rfm_recency_days")
    )
    order_count = finite_or_default(
        first_existing_column(scores, "total_orders", "frequency")
    )
    revenue = finite_or_default(first_existing_column(scores, "total_revenue"))
    return (
        scores.withColumns(rule_inputs)
        # Priority uses the raw segment value, whereas play selection uses the trimmed value.
        .withColumn(
            "priority",
            playbook.priority(
                is_flagged, playbook.is_high_value(tier, segment), tier, probability
            ),
        )
        .withColumn(
            "play",
            playbook.get_play_index(
                is_flagged, is_high_value, probability, recency, order_count
            ),
        )
        .withColumns(playbook.get_play_columns(col("play")))
        .withColumn(
            "budget_suggestion",
            playbook.compute_budget(revenue, col("priority"), probability, tier),
        )
    )
