"""DuckDB reference SQL for the ``campaigns`` queries."""

from holdfast.functions.playbook import PLAYS
from holdfast.queries.inputs_sql import (
    LATEST_SNAPSHOT,
    RISK_BUCKET,
    SEGMENT_THRESHOLD,
    NORMALIZED_SEGMENT,
    strip_sql,
)
from holdfast.queries.intake_sql import PARSED_UPLOADS

SCORES_WITH_DECISIONS = f"""
WITH valued AS (SELECT *, churn_probability * coalesce(total_revenue, 0)::DOUBLE AS expected_loss FROM score_history)
SELECT customer_id, snapshot_date, churn_probability, {RISK_BUCKET} AS risk_bucket,
       {SEGMENT_THRESHOLD} AS dynamic_threshold, (churn_probability >= dynamic_threshold)::INTEGER AS churn_flag,
       expected_loss,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY expected_loss DESC, customer_id::VARCHAR)
        <= (15 * count(*) OVER (PARTITION BY snapshot_date) + 99) // 100)::INTEGER AS action_flag_top15,
       total_revenue, total_orders::BIGINT AS total_orders, recency_days::BIGINT AS recency_days,
       tenure_days::BIGINT AS tenure_days, segment
FROM valued
"""

CHURN_DECISIONS = f"""
SELECT * EXCLUDE (total_revenue, total_orders, recency_days, tenure_days, segment) FROM ({SCORES_WITH_DECISIONS})
"""

LATEST_SCORES = f"""
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM ({SCORES_WITH_DECISIONS})
WHERE snapshot_date = {LATEST_SNAPSHOT}
"""

OPS_TARGET_LIST = f"{LATEST_SCORES} AND action_flag_top15 = 1"

TIER_THRESHOLDS = f"""
SELECT upload_id, customer_id, snapshot_date, churn_probability, {RISK_BUCKET} AS risk_bucket,
       CASE regexp_extract(lower({strip_sql("value_tier")}), '^(high|mid|low)')
            WHEN 'high' THEN 0.3 WHEN 'mid' THEN 0.5 WHEN 'low' THEN 0.7
            ELSE {SEGMENT_THRESHOLD} END::DOUBLE AS dynamic_threshold,
       (churn_probability >= dynamic_threshold)::INTEGER AS churn_flag, churn_probability AS expected_loss
FROM ({PARSED_UPLOADS}) WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL AND churn_probability IS NOT NULL
"""

CAPACITY_TARGETING = f"""
WITH measured AS (
    SELECT *, unnest(['expected_loss', 'churn_probability']) AS ranked_by,
           unnest([expected_loss, churn_probability]) AS measure
    FROM ({SCORES_WITH_DECISIONS})
),
trials AS (
    SELECT *, row_number() OVER (ranking ORDER BY measure DESC, customer_id::VARCHAR)
              <= (top_percent * count(*) OVER ranking + 99) // 100 AS targeted
    FROM (SELECT *, unnest([5, 10, 15, 20, 30]) AS top_percent FROM measured)
    WINDOW ranking AS (PARTITION BY snapshot_date, ranked_by, top_percent)
)
SELECT snapshot_date, top_percent, ranked_by, count(*) FILTER (targeted) AS target_count,
       count(*) FILTER (targeted AND churn_probability >= 0.5) AS at_risk_targets,
       min(measure) FILTER (targeted) AS cutoff_value, sum(expected_loss) FILTER (targeted) AS covered_loss,
       covered_loss / nullif(sum(expected_loss), 0) AS loss_share
FROM trials GROUP BY 1, 2, 3
"""


def _percentile_sql(percent: int) -> str:
    lower = f"sorted[(len(sorted) - 1) * {percent} // 100 + 1]"
    upper = f"sorted[((len(sorted) - 1) * {percent} + 99) // 100 + 1]"
    return f"(SELECT {lower} + ({upper} - {lower}) * ((len(sorted) - 1) * {percent} % 100 / 100) FROM revenues)"


VALUE_TIERS = f"""
WITH valued AS (SELECT customer_id, snapshot_date, coalesce(total_revenue, 0)::DOUBLE AS revenue FROM score_history),
revenues AS (SELECT list(revenue ORDER BY revenue) AS sorted FROM valued)
SELECT *, CASE WHEN revenue >= high_cut THEN 'High Value' WHEN revenue >= low_cut THEN 'Mid Value'
               ELSE 'Low Value' END AS value_tier
FROM (SELECT *, {_percentile_sql(33)} AS low_cut, {_percentile_sql(66)} AS high_cut FROM valued)
"""

_OFFERS = ", ".join(
    f"('{play.action}', '{play.offer_type}', '{play.message_angle}')" for play in PLAYS
)


def _playbook_sql(
    scores_query: str, revenue_expr: str, recency_expr: str, orders_expr: str
) -> str:
    """Build SQL that adds priority, action and budget to rows with a probability, churn flag, tier and segment."""
    return f"""
WITH traits AS (
    SELECT *, coalesce(churn_probability, 0) AS p,
           CASE WHEN value_tier ILIKE '%high%' THEN 1 WHEN value_tier ILIKE '%mid%' THEN 2
                WHEN value_tier ILIKE '%low%' THEN 3 ELSE 4 END AS tier,
           CASE WHEN tier = 1 OR lower(segment) IN ('champions', 'loyal')
                THEN CASE WHEN churn_flag = 1 THEN 1 WHEN p >= 0.6 THEN 2 ELSE 4 END
                WHEN churn_flag = 1 THEN if(tier = 2, 2, 3) ELSE 4 END AS urgency,
           coalesce(tier = 1 OR {NORMALIZED_SEGMENT} IN ('champions', 'loyal'), false) AS valuable
    FROM ({scores_query})
),
planned AS (
    SELECT *, 'P' || urgency AS priority,
           CASE WHEN churn_flag = 0 THEN CASE WHEN p < 0.4 THEN 'Growth nurture'
                                              WHEN valuable AND p >= 0.6 THEN 'Proactive retention'
                                              ELSE 'Cross-sell / upsell' END
                WHEN {recency_expr} >= 180 THEN if(valuable, 'Win-back (1:1 outreach)', 'Reactivation campaign')
                WHEN valuable THEN 'Win-back (priority queue)'
                WHEN {orders_expr} > 1 THEN 'Re-engagement email' ELSE 'Second-purchase nudge' END AS action
    FROM traits
)
SELECT * EXCLUDE (p, tier, urgency, valuable),
       round_even(100 * least([500, 200, 80, 150][tier], greatest([80, 25, 10, 15][tier],
           0.03::DOUBLE * {revenue_expr} * [1.5, 1.2, 1.0, 0.6][urgency]::DOUBLE
           * (0.8::DOUBLE + 0.4::DOUBLE * least(greatest(p, 0), 1)))), 0) / 100 AS budget_suggestion
FROM planned JOIN (VALUES {_OFFERS}) offers(action, offer_type, message_angle) USING (action)
"""


_TIERED_SCORES = f"FROM ({SCORES_WITH_DECISIONS}) JOIN ({VALUE_TIERS}) USING (customer_id, snapshot_date)"

CAMPAIGN_ACTIONS = f"""
SELECT * EXCLUDE (revenue, low_cut, high_cut) REPLACE (total_revenue::DOUBLE AS total_revenue)
FROM ({_playbook_sql(_TIERED_SCORES, "revenue", "recency_days", "total_orders")})
"""

CAMPAIGN_BUDGETS = f"""
SELECT customer_id, snapshot_date, value_tier, priority, budget_suggestion FROM ({CAMPAIGN_ACTIONS})
"""

LATEST_ACTIONS = (
    f"SELECT * FROM ({CAMPAIGN_ACTIONS}) WHERE snapshot_date = {LATEST_SNAPSHOT}"
)

_PLAN_COLUMNS = (
    "value_tier, priority, action, offer_type, message_angle, budget_suggestion"
)

CAMPAIGN_ACTION_LIST = f"""
SELECT customer_id, snapshot_date, churn_probability, risk_bucket, expected_loss, {_PLAN_COLUMNS}
FROM ({CAMPAIGN_ACTIONS}) WHERE action_flag_top15 = 1 AND churn_flag = 1
"""

_FLAGGED_UPLOADS = f"""
SELECT * REPLACE (coalesce(nullif(value_tier, ''), 'Unknown') AS value_tier), coalesce(churn_probability, 0) AS given,
       CASE WHEN given <= -1 THEN NULL WHEN given <= 0.5 THEN 'Low' WHEN given <= 0.8 THEN 'Medium'
            WHEN given <= 2 THEN 'High' END AS risk_bucket,
       CASE risk_bucket WHEN 'High' THEN 0.3 WHEN 'Medium' THEN 0.5 ELSE 0.7 END::DOUBLE AS dynamic_threshold,
       (given >= dynamic_threshold)::INTEGER AS churn_flag
FROM ({PARSED_UPLOADS})
"""

_MINIMAL_UPLOADS = f"SELECT * REPLACE ('Unknown' AS value_tier, NULL::VARCHAR AS segment) FROM ({_FLAGGED_UPLOADS})"

CAMPAIGN_ACTIONS_MINIMAL = f"""
SELECT upload_id, customer_id, snapshot_date, churn_probability, risk_bucket, dynamic_threshold, churn_flag,
       {_PLAN_COLUMNS}
FROM ({_playbook_sql(_MINIMAL_UPLOADS, "0", "0", "0")})
"""

CAMPAIGN_ACTIONS_GIVEN_TIERS = f"""
SELECT upload_id, customer_id, snapshot_date, churn_flag, {_PLAN_COLUMNS}
FROM ({_playbook_sql(_FLAGGED_UPLOADS, "0", "recencydays", "frequency")})
"""

CAMPAIGN_OFFER_SUMMARY = f"""
SELECT snapshot_date, action, offer_type, count(*) AS customer_count,
       sum(budget_suggestion::DECIMAL(9, 2))::DOUBLE AS total_budget, sum(expected_loss) AS expected_loss,
       sum(action_flag_top15)::BIGINT AS top_customer_count,
       sum(budget_suggestion::DECIMAL(9, 2) * action_flag_top15)::DOUBLE AS top_budget
FROM ({CAMPAIGN_ACTIONS}) GROUP BY 1, 2, 3
"""

_ACTIONS_BY_MODE = f"""
SELECT *, action_mode = 'all' OR action_flag_top15 = 1 AS in_mode
FROM (SELECT *, unnest(['all', 'top']) AS action_mode FROM ({CAMPAIGN_ACTIONS}))
"""

ACTION_COVERAGE = f"""
SELECT snapshot_date, action_mode, count(*) AS scored_customers, count(*) FILTER (in_mode) AS action_customers,
       action_customers / scored_customers AS action_coverage, sum(action_flag_top15)::BIGINT AS listed_customers,
       count(*) FILTER (churn_probability >= 0.5) AS at_risk_customers,
       count(*) FILTER (churn_probability >= 0.5 AND action_flag_top15 = 1) AS listed_at_risk,
       listed_at_risk / greatest(at_risk_customers, 1) AS at_risk_coverage
FROM ({_ACTIONS_BY_MODE}) GROUP BY 1, 2
"""

PRIORITY_MIX = f"""
SELECT snapshot_date, action_mode, priority, count(*) AS customer_count,
       (sum(count(*)) OVER (PARTITION BY snapshot_date, action_mode))::BIGINT AS action_customers,
       customer_count / action_customers AS priority_share
FROM ({_ACTIONS_BY_MODE}) WHERE in_mode GROUP BY 1, 2, 3
"""

ACTION_LIST_MEMBERSHIP = f"""
SELECT customer_id, action_mode, bool_or(in_mode)::INTEGER AS in_action_list, count(*) FILTER (in_mode) AS listed_rows,
       max(snapshot_date) FILTER (in_mode) AS last_listed
FROM ({_ACTIONS_BY_MODE}) GROUP BY 1, 2
"""
