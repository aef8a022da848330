"""DuckDB SQL equivalents of the ``reports`` queries."""

from holdfast.kpis.customers import (
    STATUS_COMPLETE,
    STATUS_EARLIER_SNAPSHOT,
    STATUS_NOT_ACTIVE_YET,
    STATUS_NOT_SCORED,
)
from holdfast.queries.campaigns_sql import SCORES_WITH_DECISIONS
from holdfast.queries.inputs_sql import (
    CALENDAR_DAYS,
    LAST_SALE_DATE,
    LATEST_SNAPSHOT,
    MONTH_ENDS,
    PURCHASES,
)
from holdfast.queries.sales_sql import VIEW_PURCHASES

REPORT_MODEL_REFRESH = f"""
WITH purchases AS ({PURCHASES})
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       0::BIGINT AS unknown_customer_rows, 0::BIGINT AS unknown_date_rows
FROM purchases
UNION ALL
SELECT unnest(['fact_scores', 'fact_actions']), count(*), count(DISTINCT customer_id),
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM purchases)),
       count(*) FILTER (snapshot_date NOT IN ({MONTH_ENDS}))
FROM score_history
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL, NULL, NULL FROM purchases
UNION ALL SELECT 'dim_product', count(DISTINCT stock_code), NULL, NULL, NULL FROM purchases
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM ({CALENDAR_DAYS})
UNION ALL SELECT 'dim_snapshot', count(*), NULL, NULL, NULL FROM ({MONTH_ENDS})
"""

REPORT_CONTEXT = f"""
WITH purchases AS ({PURCHASES}),
resolved AS (
    SELECT view_id, snapshot_date, min(day) AS first_day, max(day) AS final_day, {LAST_SALE_DATE} AS latest_date,
           coalesce(snapshot_date, {LATEST_SNAPSHOT}) AS selected_snapshot
    FROM report_views LEFT JOIN ({CALENDAR_DAYS})
    ON day BETWEEN coalesce(period_start, DATE '-infinity') AND coalesce(period_end, DATE 'infinity')
    GROUP BY view_id, snapshot_date
)
SELECT view_id, latest_date, if(first_day = final_day, first_day, latest_date) AS selected_date,
       strftime(first_day, '%d %b %Y') || ' – ' || strftime(final_day, '%d %b %Y') AS sales_period,
       if(last_day(first_day) = last_day(final_day), strftime(first_day, '%Y-%m'), 'multiple periods') AS period_label,
       selected_snapshot, strftime(selected_snapshot, '%d %b %Y') AS snapshot_text,
       (SELECT max(s.snapshot_date) FROM score_history s
        WHERE s.snapshot_date < selected_snapshot) AS previous_snapshot,
       coalesce(strftime(snapshot_date, '%Y-%m'), 'latest snapshot') AS snapshot_label
FROM resolved
"""


def _compact_currency_sql(amount: str) -> str:
    return f"""
'$' || CASE WHEN abs({amount}) >= 1e9 THEN format('{{:,.2f}}B', round({amount}, -7)::DOUBLE / 1e9)
            WHEN abs({amount}) >= 1e6 THEN format('{{:,.2f}}M', round({amount}, -4)::DOUBLE / 1e6)
            WHEN abs({amount}) >= 1e3 THEN format('{{:,.1f}}K', round({amount}, -2)::DOUBLE / 1e3)
            ELSE format('{{:,}}', round({amount})::BIGINT) END
"""


def _percent_sql(ratio: str) -> str:
    return f"round(({ratio} * 100)::DECIMAL(28, 6), 1) || '%'"


EXECUTIVE_SUMMARY = f"""
WITH sold AS (SELECT view_id, sum(amount) AS amount, count(DISTINCT invoice_no) AS orders {VIEW_PURCHASES} GROUP BY 1),
risk AS (
    SELECT snapshot_date AS selected_snapshot, count(*) AS customers, sum(total_revenue) AS exposed,
           sum(action_flag_top15)::DOUBLE / count(*) AS coverage
    FROM ({SCORES_WITH_DECISIONS}) WHERE churn_probability >= 0.5 GROUP BY 1
)
SELECT view_id, amount::DOUBLE AS revenue, coalesce(orders, 0) AS order_count, selected_snapshot,
       coalesce(customers, 0) AS at_risk_customers, exposed::DOUBLE AS revenue_at_risk,
       coalesce(coverage, 0) AS at_risk_coverage, {_compact_currency_sql("amount")} AS revenue_text,
       {_compact_currency_sql("exposed")} AS risk_revenue_text,
       format('Sales ({{}}): {{}} from {{}} orders. ', period_label, coalesce(revenue_text, 'no revenue'), order_count)
       || format('Risk ({{}}): {{}} customers at risk, with {{}} at stake; the top list covers {{}} of them.',
                 snapshot_label, at_risk_customers, coalesce(risk_revenue_text, 'no revenue'),
                 {_percent_sql("at_risk_coverage")}) AS narrative
FROM ({REPORT_CONTEXT}) LEFT JOIN sold USING (view_id) LEFT JOIN risk USING (selected_snapshot)
"""


def _profiles_sql(lookups: str) -> str:
    return f"""
WITH scores AS ({SCORES_WITH_DECISIONS}),
asked AS (
    SELECT lookup_id, customer_id, coalesce(selected_date, {LATEST_SNAPSHOT}) AS as_of
    FROM {lookups} WHERE customer_id IS NOT NULL
),
dated AS (
    SELECT lookup_id, a.customer_id, as_of, coalesce(max(snapshot_date), as_of) AS effective_date
    FROM asked a LEFT JOIN scores s ON s.customer_id = a.customer_id AND snapshot_date <= as_of GROUP BY 1, 2, 3
),
bought AS (
    SELECT lookup_id, customer_id, as_of, effective_date, min(sale_date) AS first_purchase_date,
           (count(*) FILTER (counts) > 0)::INTEGER AS has_history, max(sale_date) FILTER (counts) AS last_purchase_date,
           count(DISTINCT invoice_no) FILTER (counts) AS order_count, (sum(amount) FILTER (counts))::DOUBLE AS revenue,
           (sum(quantity) FILTER (counts))::BIGINT AS units, revenue / order_count AS aov
    FROM (SELECT *, sale_date <= effective_date AS counts FROM dated LEFT JOIN ({PURCHASES}) USING (customer_id))
    GROUP BY 1, 2, 3, 4
)
SELECT b.*, (nearest.customer_id IS NOT NULL)::INTEGER AS has_score, nearest.churn_probability, nearest.expected_loss,
       exact.churn_flag, coalesce(['Not Flagged', 'Churn Flagged'][exact.churn_flag + 1], 'N/A') AS churn_status,
       nearest.segment, nearest.risk_bucket
FROM bought b
LEFT JOIN scores nearest ON nearest.customer_id = b.customer_id AND nearest.snapshot_date = effective_date
LEFT JOIN scores exact ON exact.customer_id = b.customer_id AND exact.snapshot_date = as_of
"""


def _profile_summaries_sql(lookups: str) -> str:
    return f"""
SELECT lookup_id,
       CASE WHEN has_history = 0 THEN '{STATUS_NOT_ACTIVE_YET}' WHEN has_score = 0 THEN '{STATUS_NOT_SCORED}'
            WHEN effective_date < as_of THEN '{STATUS_EARLIER_SNAPSHOT}' ELSE '{STATUS_COMPLETE}' END AS status,
       'Customer ' || customer_id || if(
           has_history = 0,
           concat(' has no purchases on/before the effective snapshot date (', day_text, ').'),
           format(' | Snapshot: {{}} | Segment: {{}} | Risk: {{}} | Churn Prob: {{}}'
                  || ' | Exp. Loss: {{}} | Last Purchase: {{}}',
                  day_text, coalesce(segment, 'N/A'), coalesce(risk_bucket, 'N/A'),
                  coalesce({_percent_sql("churn_probability")}, ''),
                  coalesce(if(loss < 0, '-$', '$') || format('{{:,}}', abs(loss)), ''),
                  strftime(last_purchase_date, '%d %b %Y'))) AS summary
FROM (SELECT *, strftime(effective_date, '%d/%m/%Y') AS day_text, round(expected_loss::DECIMAL(28, 6))::BIGINT AS loss
      FROM ({_profiles_sql(lookups)}))
"""


def _with_effective_date_sql(as_of: str) -> str:
    return f"""
SELECT *, coalesce((SELECT max(snapshot_date) FROM score_history s
                    WHERE s.customer_id = p.customer_id AND snapshot_date <= {as_of}), {as_of}) AS effective_date
FROM ({PURCHASES}) p
"""


def _pages_sql(scope: str, customers: str, as_of: str) -> str:
    lookups = f"(SELECT DISTINCT customer_id, customer_id AS lookup_id, {as_of} AS selected_date FROM {customers})"
    return f"""
SELECT '{scope}' AS scope, p.* EXCLUDE (lookup_id, segment, risk_bucket), status, summary,
       coalesce(months, 0) AS trend_months, trend_revenue, coalesce(products, 0) AS product_count,
       units AS product_units, revenue AS product_revenue
FROM ({_profiles_sql(lookups)}) p JOIN ({_profile_summaries_sql(lookups)}) USING (lookup_id) LEFT JOIN (
    SELECT customer_id, count(DISTINCT month_start) FILTER (last_day(month_start) <= effective_date) AS months,
           (sum(amount) FILTER (last_day(month_start) <= effective_date))::DOUBLE AS trend_revenue,
           count(DISTINCT [stock_code]) FILTER (sale_date <= effective_date) AS products
    FROM ({_with_effective_date_sql(as_of)}) GROUP BY 1
) USING (customer_id)
"""


_SELECTED_DATE = "DATE '2024-12-15'"
_ALL_CUSTOMERS = f"(SELECT customer_id FROM ({PURCHASES}) UNION SELECT customer_id FROM score_history)"

CUSTOMER_360 = f"SELECT * EXCLUDE (segment, risk_bucket) FROM ({_profiles_sql('customer_lookups')})"

CUSTOMER_360_STORY = _profile_summaries_sql("customer_lookups")

CUSTOMER_360_PUBLISH = f"""
{_pages_sql("all", _ALL_CUSTOMERS, LATEST_SNAPSHOT)} UNION ALL {_pages_sql("chosen", "customer_lookups", _SELECTED_DATE)}
"""

CUSTOMER_REVENUE_TREND = f"""
SELECT customer_id, month_start, effective_date, sum(amount)::DOUBLE AS revenue
FROM ({_with_effective_date_sql(_SELECTED_DATE)}) WHERE last_day(month_start) <= effective_date GROUP BY ALL
"""

CUSTOMER_PRODUCTS = f"""
SELECT customer_id, stock_code, effective_date, max(invoice_date) AS last_purchase, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue
FROM ({_with_effective_date_sql(_SELECTED_DATE)}) WHERE sale_date <= effective_date GROUP BY ALL
"""
