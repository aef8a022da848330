"""Business rules that classify a customer snapshot: segment, risk bucket, decision threshold and value tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, when

from holdfast.functions.parsing import look_up, strip

# Minimum churn probabilities for the Medium and High risk buckets.
MEDIUM_RISK_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.8
AT_RISK_BUCKETS = ("High", "Medium")

# Churn probability thresholds for flagging. Higher-value customers get a lower one, as more revenue is at risk.
AGGRESSIVE_THRESHOLD = 0.3
DEFAULT_THRESHOLD = 0.5
CONSERVATIVE_THRESHOLD = 0.7
TIER_THRESHOLDS = {
    "high": AGGRESSIVE_THRESHOLD,
    "mid": DEFAULT_THRESHOLD,
    "low": CONSERVATIVE_THRESHOLD,
}
CORE_SEGMENTS = ("champions", "loyal")
LAPSING_SEGMENTS = ("at risk", "hibernating", "lost", "about to sleep")
SEGMENT_THRESHOLDS = dict.fromkeys(CORE_SEGMENTS, AGGRESSIVE_THRESHOLD) | dict.fromkeys(
    LAPSING_SEGMENTS, CONSERVATIVE_THRESHOLD
)

UNKNOWN_TIER = "Unknown"


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Map the three RFM quintile scores (5 is best) to one of nine segments."""
    recent_segment = (
        when(frequency == 1, "New Customers")
        .when(frequency <= 3, "Potential Loyalist")
        .when(monetary >= 4, "Champions")
        .otherwise("Loyal")
    )
    mid_recency_segment = when(frequency <= 2, "Promising").otherwise("Needs Attention")
    inactive_segment = (
        when((frequency >= 3) | (monetary >= 4), "At Risk")
        .when(recency == 2, "About To Sleep")
        .otherwise("Lost")
    )
    return (
        when(recency >= 4, recent_segment)
        .when(recency == 3, mid_recency_segment)
        .otherwise(inactive_segment)
    )


def risk_bucket(probability: Column) -> Column:
    """Bucket a churn probability as High, Medium or Low. Boundary values fall in the higher bucket."""
    return (
        when(probability >= HIGH_RISK_THRESHOLD, "High")
        .when(probability >= MEDIUM_RISK_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def is_at_risk(bucket: Column) -> Column:
    return bucket.isin(*AT_RISK_BUCKETS)


def decision_threshold(segment: Column, tier: Column) -> Column:
    """Return the churn flag threshold for the value tier, falling back to the segment and then the default."""
    tier_prefix = regexp_extract(
        lower(strip(tier)), f"^({'|'.join(TIER_THRESHOLDS)})", 1
    )
    by_tier = look_up(TIER_THRESHOLDS, tier_prefix)
    by_segment = look_up(SEGMENT_THRESHOLDS, lower(strip(segment)))
    return coalesce(by_tier, by_segment, lit(DEFAULT_THRESHOLD))


def bare_score_bucket(probability: Column) -> Column:
    """Derive the risk bucket for a score that lacks one. Unlike ``risk_bucket``, boundaries fall in the lower bucket.

    Values far outside [0, 1] are treated as invalid probabilities and yield null.
    """
    bucket = when(probability > HIGH_RISK_THRESHOLD, "High").when(
        probability > MEDIUM_RISK_THRESHOLD, "Medium"
    )
    return when((probability > -1) & (probability <= 2), bucket.otherwise("Low"))


def get_fallback_threshold(bucket: Column) -> Column:
    """Derive a score's missing decision threshold from its risk bucket alone."""
    name = lower(bucket)
    return (
        when(name == "high", AGGRESSIVE_THRESHOLD)
        .when(name == "medium", DEFAULT_THRESHOLD)
        .otherwise(CONSERVATIVE_THRESHOLD)
    )


def value_tier(revenue: Column, low_cutoff: Column, high_cutoff: Column) -> Column:
    return (
        when(revenue >= high_cutoff, "High Value")
        .when(revenue >= low_cutoff, "Mid Value")
        .otherwise("Low Value")
    )
