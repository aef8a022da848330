"""Retention playbook rules that assign each customer a priority, an offer and a budget."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, greatest, least, lit, lower, rint, when

from holdfast.functions.parsing import look_up
from holdfast.functions.rules import CORE_SEGMENTS


class Play(NamedTuple):
    needs: tuple[str, ...]
    action: str
    offer_type: str
    message_angle: str


# Eligibility conditions and campaign copy for each play. The first matching play is selected.
PLAYS = (
    Play(
        ("flagged", "valuable", "dormant"),
        "Win-back (1:1 outreach)",
        "Personalized discount (10–15%)",
        "We miss you + tailored picks",
    ),
    Play(
        ("flagged", "valuable"),
        "Win-back (priority queue)",
        "Personalized voucher (10%)",
        "Exclusive comeback: curated bestsellers",
    ),
    Play(
        ("flagged", "dormant"),
        "Reactivation campaign",
        "Free shipping / limited-time voucher",
        "Limited-time comeback offer",
    ),
    Play(
        ("flagged", "one_timer"),
        "Second-purchase nudge",
        "Small voucher (5–10%)",
        "Complete your set / popular add-ons",
    ),
    Play(
        ("flagged",),
        "Re-engagement email",
        "Small voucher (5–10%)",
        "New arrivals + reminder",
    ),
    Play(
        ("valuable", "wavering"),
        "Proactive retention",
        "Perks / early access",
        "VIP early access + tailored picks",
    ),
    Play(
        ("lukewarm",),
        "Cross-sell / upsell",
        "Bundle offer",
        "Recommended bundles based on your history",
    ),
    Play(
        (),
        "Growth nurture",
        "Content / recommendations",
        "New arrivals + personalized recommendations",
    ),
)
PLAY_COLUMNS = ("action", "offer_type", "message_angle")

# Inclusive lower bounds for the conditions: days since the last purchase, and churn probabilities.
DORMANT_MIN_DAYS = 180
ELEVATED_RISK_THRESHOLD = 0.6
MODERATE_RISK_THRESHOLD = 0.4

# The budget is a share of lifetime revenue, scaled by priority and risk, and clamped to the tier's (min, max).
REVENUE_SHARE = 0.03
PRIORITY_FACTORS = {"P1": 1.5, "P2": 1.2, "P3": 1.0, "P4": 0.6}
RISK_FACTOR_BASE = 0.8
RISK_FACTOR_SLOPE = 0.4
TIER_BUDGETS = {"high": (80.0, 500.0), "mid": (25.0, 200.0), "low": (10.0, 80.0)}
DEFAULT_TIER_BUDGET = (15.0, 150.0)


def _tier_contains(tier: Column, keyword: str) -> Column:
    return lower(tier).contains(keyword)


def is_high_value(tier: Column, segment: Column) -> Column:
    """Check whether a customer is in a high-value tier or a core segment (case-insensitive)."""
    return coalesce(
        _tier_contains(tier, "high") | lower(segment).isin(*CORE_SEGMENTS), lit(False)
    )


def priority(
    flagged: Column, high_value: Column, tier: Column, churn_prob: Column
) -> Column:
    """Assign a priority from ``P1`` (most urgent) to ``P4``."""
    if_flagged = (
        when(high_value, "P1").when(_tier_contains(tier, "mid"), "P2").otherwise("P3")
    )
    return (
        when(flagged, if_flagged)
        .when(high_value & (churn_prob >= ELEVATED_RISK_THRESHOLD), "P2")
        .otherwise("P4")
    )


def get_play_index(
    flagged: Column,
    high_value: Column,
    churn_prob: Column,
    recency_days: Column,
    orders: Column,
) -> Column:
    """Return the index in ``PLAYS`` of the first play whose conditions the customer meets."""
    conditions = {
        "flagged": flagged,
        "valuable": high_value,
        "dormant": recency_days >= DORMANT_MIN_DAYS,
        "one_timer": orders <= 1,
        "wavering": churn_prob >= ELEVATED_RISK_THRESHOLD,
        "lukewarm": churn_prob >= MODERATE_RISK_THRESHOLD,
    }
    matches = []
    for index, play in enumerate(PLAYS):
        is_eligible = lit(True)
        for condition_name in play.needs:
            is_eligible &= conditions[condition_name]
        matches.append(when(is_eligible, index))
    return coalesce(*matches)


def get_play_columns(index: Column) -> dict[str, Column]:
    """Return the action, offer and message of the play at ``index``, keyed by column name."""
    return {
        name: get(lit([getattr(play, name) for play in PLAYS]), index)
        for name in PLAY_COLUMNS
    }


def compute_budget(
    revenue: Column, priority_level: Column, churn_prob: Column, tier: Column
) -> Column:
    """Compute the suggested spend per customer, rounded half to even to the nearest cent.

    Customers with no revenue get their tier's minimum budget.
    """
    priority_factor = look_up(PRIORITY_FACTORS, priority_level)
    risk_factor = RISK_FACTOR_BASE + RISK_FACTOR_SLOPE * _clamp(
        churn_prob, lit(0.0), lit(1.0)
    )
    limits = coalesce(
        *(
            when(_tier_contains(tier, keyword), lit(list(bounds)))
            for keyword, bounds in TIER_BUDGETS.items()
        ),
        lit(list(DEFAULT_TIER_BUDGET)),
    )
    amount = _clamp(
        REVENUE_SHARE * revenue * priority_factor * risk_factor, limits[0], limits[1]
    )
    return rint(amount * 100) / 100


def _clamp(value: Column, lower_bound: Column, upper_bound: Column) -> Column:
    return least(greatest(value, lower_bound), upper_bound)
