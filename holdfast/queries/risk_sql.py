"""DuckDB SQL equivalents of the ``risk`` queries."""

from holdfast.queries.campaigns_sql import SCORES_WITH_DECISIONS
from holdfast.queries.inputs_sql import LATEST_SNAPSHOT, NORMALIZED_SEGMENT
from holdfast.queries.sales_sql import DIM_CUSTOMER

_SCORES = f"""
SELECT * REPLACE ({NORMALIZED_SEGMENT} AS segment), churn_probability >= 0.5 AS at_risk
FROM ({SCORES_WITH_DECISIONS}) JOIN (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
    FROM score_history GROUP BY snapshot_date
) USING (snapshot_date)
"""

_EXPOSURE_CHANGE = (
    "coalesce(now.exposed - earlier.exposed, now.exposed, -earlier.exposed)::DOUBLE"
)

RISK_KPIS = f"""
WITH totals AS (
    SELECT snapshot_date, previous_snapshot, count(*) AS scored_customers, sum(churn_flag)::BIGINT AS flagged_customers,
           flagged_customers / scored_customers AS flag_rate, count(*) FILTER (at_risk) AS at_risk_customers,
           avg(churn_probability) AS avg_probability, median(churn_probability) AS median_probability,
           sum(total_revenue)::DOUBLE AS revenue, sum(total_revenue) FILTER (at_risk) AS exposed,
           exposed::DOUBLE AS revenue_at_risk, sum(expected_loss) AS expected_loss,
           sum(expected_loss) FILTER (at_risk) AS expected_loss_at_risk
    FROM ({_SCORES}) GROUP BY 1, 2
)
SELECT now.* EXCLUDE (previous_snapshot, exposed), {_EXPOSURE_CHANGE} AS revenue_at_risk_change
FROM totals now LEFT JOIN totals earlier ON earlier.snapshot_date = now.previous_snapshot
"""

RISK_TREND = f"""
WITH totals AS (
    SELECT snapshot_date, previous_snapshot, segment, avg(churn_probability) AS avg_probability,
           sum(total_revenue) FILTER (at_risk) AS exposed
    FROM ({_SCORES}) GROUP BY 1, 2, 3
)
SELECT now.snapshot_date, now.segment, now.avg_probability, now.exposed::DOUBLE AS revenue_at_risk,
       now.previous_snapshot, earlier.exposed::DOUBLE AS previous_revenue_at_risk,
       {_EXPOSURE_CHANGE} AS revenue_at_risk_change
FROM totals now LEFT JOIN totals earlier
ON earlier.snapshot_date = now.previous_snapshot AND earlier.segment IS NOT DISTINCT FROM now.segment
"""

COUNTRY_RISK = f"""
SELECT country, snapshot_date, count(*) AS scored_customers, count(*) FILTER (risk_bucket = 'High') AS high_customers,
       count(*) FILTER (risk_bucket = 'Medium') AS medium_customers,
       count(*) FILTER (risk_bucket = 'Low') AS low_customers,
       format('High: {{:,}} | Med: {{:,}} | Low: {{:,}}', high_customers, medium_customers, low_customers) AS risk_mix,
       (sum(total_revenue) FILTER (at_risk))::DOUBLE AS revenue_at_risk, sum(expected_loss) AS expected_loss
FROM ({_SCORES}) LEFT JOIN ({DIM_CUSTOMER}) USING (customer_id) WHERE snapshot_date = {LATEST_SNAPSHOT} GROUP BY 1, 2
"""

SEGMENT_MIX = f"""
SELECT snapshot_date, segment, count(*) AS customer_count,
       count(*) / (sum(count(*)) OVER (PARTITION BY snapshot_date))::DOUBLE AS customer_share,
       sum(total_revenue)::DOUBLE AS revenue,
       sum(recency_days)::DOUBLE / nullif(count(recency_days), 0) AS avg_recency_days
FROM ({_SCORES}) GROUP BY 1, 2
"""

SEGMENT_SWITCH_RATE = f"""
WITH scores AS ({_SCORES})
SELECT now.snapshot_date, now.previous_snapshot, count(earlier.segment) AS comparable_customers,
       count(earlier.segment) FILTER (earlier.segment IS DISTINCT FROM now.segment) AS switched_customers,
       if(now.previous_snapshot IS NULL, NULL, switched_customers / greatest(comparable_customers, 1)) AS switch_rate
FROM scores now LEFT JOIN scores earlier
ON earlier.customer_id = now.customer_id AND earlier.snapshot_date = now.previous_snapshot
GROUP BY 1, 2
"""
