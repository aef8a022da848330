"""DuckDB SQL equivalents of the ``segments`` queries."""

from holdfast.queries.inputs_sql import (
    MONTH_ENDS,
    PURCHASES,
    SEGMENT_THRESHOLD,
    whole_days_sql,
)


def _quintile_sql(metric: str) -> str:
    rank = f"row_number() OVER (PARTITION BY snapshot_date ORDER BY {metric}, customer_id::VARCHAR)"
    row_count = "count(*) OVER (PARTITION BY snapshot_date)"
    return f"if({row_count} = 1, 3, greatest(1, ceil(5 * ({rank} - 1) / greatest({row_count} - 1, 1))))::INTEGER"


def _segments_sql(purchases: str, snapshots: str) -> str:
    return f"""
WITH purchases AS ({purchases}),
metrics AS (
    SELECT customer_id, snapshot_date, strftime(snapshot_date, '%Y-%m') AS year_month,
           {whole_days_sql("max(invoice_date)", "snapshot_date")} + 1 AS rfm_recency_days,
           count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary
    FROM purchases JOIN ({snapshots}) ON invoice_date <= snapshot_date GROUP BY customer_id, snapshot_date
),
scored AS (
    SELECT *, 6 - {_quintile_sql("rfm_recency_days")} AS r_score, {_quintile_sql("frequency")} AS f_score,
           {_quintile_sql("monetary")} AS m_score
    FROM metrics
)
SELECT * REPLACE (monetary::DOUBLE AS monetary), r_score + f_score + m_score AS rfm_score,
       CASE WHEN r_score >= 4 THEN CASE WHEN f_score = 1 THEN 'New Customers' WHEN f_score < 4 THEN 'Potential Loyalist'
                                        WHEN m_score < 4 THEN 'Loyal' ELSE 'Champions' END
            WHEN r_score = 3 THEN if(f_score > 2, 'Needs Attention', 'Promising')
            WHEN f_score > 2 OR m_score > 3 THEN 'At Risk'
            ELSE if(r_score = 1, 'Lost', 'About To Sleep') END AS segment
FROM scored
"""


RFM_SEGMENTS = _segments_sql(PURCHASES, MONTH_ENDS)

_ORDERS = """
SELECT o_custkey AS customer_id, o_orderdate AS invoice_date, o_orderkey AS invoice_no,
       coalesce(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(38, 2)), 0) AS amount
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
"""

RFM_FROM_ORDERS = f"""
SELECT * EXCLUDE (year_month)
FROM ({_segments_sql(_ORDERS, "SELECT last_day(max(invoice_date)) AS snapshot_date FROM purchases")})
"""

RFM_SEGMENT_REVENUE = f"""
WITH latest AS (
    SELECT *, monetary::DECIMAL(38, 2) AS worth FROM ({RFM_SEGMENTS}) QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT segment, snapshot_date, count(*) AS customer_count, sum(worth)::DOUBLE AS revenue,
       sum(rfm_recency_days)::DOUBLE / count(*) AS avg_recency_days, sum(frequency)::DOUBLE / count(*) AS avg_frequency,
       count(*) / (sum(count(*)) OVER ())::DOUBLE AS customer_share,
       sum(worth)::DOUBLE / (sum(sum(worth)) OVER ())::DOUBLE AS revenue_share
FROM latest GROUP BY segment, snapshot_date
"""

SEGMENT_TRANSITIONS = f"""
WITH segments AS ({RFM_SEGMENTS})
SELECT now.snapshot_date, earlier.segment AS from_segment, now.segment AS to_segment, count(*) AS customer_count,
       sum(now.monetary::DECIMAL(38, 2))::DOUBLE AS revenue,
       count(*) / (sum(count(*)) OVER (PARTITION BY now.snapshot_date, earlier.segment))::DOUBLE AS from_share
FROM segments now LEFT JOIN segments earlier
ON earlier.customer_id = now.customer_id AND last_day(earlier.snapshot_date + 1) = now.snapshot_date
GROUP BY 1, 2, 3
"""

SEGMENT_ENRICHMENT = f"""
SELECT * EXCLUDE (year_month), {SEGMENT_THRESHOLD} AS dynamic_threshold,
       (churn_probability >= dynamic_threshold)::INTEGER AS churn_flag
FROM (SELECT customer_id, snapshot_date, churn_probability FROM score_history)
LEFT JOIN ({RFM_SEGMENTS}) USING (customer_id, snapshot_date)
"""
