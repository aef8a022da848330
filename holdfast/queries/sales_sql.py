"""DuckDB SQL equivalents of the ``sales`` queries."""

from holdfast.queries.inputs_sql import (
    CALENDAR_DAYS,
    LAST_SALE_DATE,
    MONTH_ENDS,
    PURCHASES,
)

DIM_CUSTOMER = f"""
SELECT customer_id, min(sale_date) AS first_purchase_date, min(month_start) AS cohort_month,
       first(country ORDER BY invoice_date DESC, country DESC NULLS LAST) AS country
FROM ({PURCHASES}) GROUP BY customer_id
"""

DIM_PRODUCT = f"""
SELECT stock_code, if(count(DISTINCT description) = 1, min(description), NULL) AS description,
       count(DISTINCT description) AS description_count
FROM ({PURCHASES}) WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

DIM_DATE = f"""
WITH purchases AS ({PURCHASES})
SELECT day AS calendar_date, strftime(day, '%Y-%m') AS year_month, date_trunc('month', day)::DATE AS month_start,
       last_day(day) AS month_end, (last_day(day) <= {LAST_SALE_DATE})::INTEGER AS is_completed_month
FROM ({CALENDAR_DAYS})
"""

SNAPSHOT_CALENDAR = f"""
WITH purchases AS ({PURCHASES})
SELECT snapshot_date, strftime(snapshot_date, '%Y-%m') AS year_month,
       lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot,
       count(DISTINCT customer_id) AS customer_count, snapshot_date + 90 <= {LAST_SALE_DATE} AS observable
FROM ({MONTH_ENDS}) LEFT JOIN purchases ON invoice_date <= snapshot_date GROUP BY snapshot_date
"""

SALES_KPIS = f"""
SELECT ['month_country', 'month', 'country', 'all'][grouping(month_start, country) + 1] AS grain, month_start, country,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_id) AS customer_count, revenue / order_count AS aov, revenue / customer_count AS arpu
FROM ({PURCHASES}) GROUP BY CUBE (month_start, country) HAVING count(*) > 0
"""


def _growth_sql(grain: str, date_spine: str, group_key: str) -> str:
    return f"""
WITH purchases AS ({PURCHASES}),
totals AS (
    SELECT grid.*, sum(amount) AS revenue, count(DISTINCT invoice_no) AS orders
    FROM ({date_spine}) grid LEFT JOIN purchases p ON p.{grain} = grid.day AND {group_key} IS NOT DISTINCT FROM grid.market
    GROUP BY ALL
)
SELECT now.day AS {grain}, now.market AS country, now.revenue::DOUBLE AS revenue, now.orders AS order_count,
       pm.revenue::DOUBLE AS revenue_pm, ly.revenue::DOUBLE AS revenue_ly,
       pm.orders AS orders_pm, ly.orders AS orders_ly,
       (coalesce(now.revenue, 0) - pm.revenue)::DOUBLE / pm.revenue::DOUBLE AS revenue_mom,
       (coalesce(now.revenue, 0) - ly.revenue)::DOUBLE / ly.revenue::DOUBLE AS revenue_yoy,
       (now.orders - pm.orders) / nullif(pm.orders, 0) AS orders_mom,
       (now.orders - ly.orders) / nullif(ly.orders, 0) AS orders_yoy
FROM totals now
LEFT JOIN totals pm ON pm.day = now.day - INTERVAL 1 MONTH AND pm.market IS NOT DISTINCT FROM now.market
LEFT JOIN totals ly ON ly.day = now.day - INTERVAL 12 MONTH AND ly.market IS NOT DISTINCT FROM now.market
"""


_MONTHS = f"SELECT date_trunc('month', snapshot_date)::DATE AS day, 'all' AS market FROM ({MONTH_ENDS})"

SALES_GROWTH = f"""
WITH purchases AS ({PURCHASES}),
months AS (
    SELECT * EXCLUDE (country), (last_day(month_start) <= {LAST_SALE_DATE})::INTEGER AS is_completed_month
    FROM ({_growth_sql("month_start", _MONTHS, "'all'")})
)
SELECT *, if(is_completed_month = 1, revenue_mom, NULL) AS revenue_mom_complete,
       if(is_completed_month = 1, revenue_yoy, NULL) AS revenue_yoy_complete,
       if(is_completed_month = 1, orders_mom, NULL) AS orders_mom_complete,
       if(is_completed_month = 1, orders_yoy, NULL) AS orders_yoy_complete
FROM months
"""

SALES_GROWTH_DAILY = _growth_sql(
    "sale_date",
    f"SELECT day, unnest((SELECT list(DISTINCT country) FROM purchases)) AS market FROM ({CALENDAR_DAYS})",
    "p.country",
)

NEW_CUSTOMERS = f"""
WITH purchases AS ({PURCHASES}),
anchors AS (SELECT day AS anchor_date, (day - INTERVAL 12 MONTH)::DATE + 1 AS window_start FROM ({CALENDAR_DAYS}))
SELECT anchor_date, window_start, count(customer_id) AS new_customers,
       count(*) FILTER (first_purchase_date = anchor_date) AS first_time_buyers
FROM anchors LEFT JOIN ({DIM_CUSTOMER}) ON first_purchase_date BETWEEN window_start AND anchor_date GROUP BY 1, 2
"""

REPEAT_RATE = f"""
WITH purchases AS ({PURCHASES}),
buyers AS (
    SELECT day, customer_id, count(DISTINCT invoice_no) AS invoices
    FROM ({CALENDAR_DAYS}) LEFT JOIN (SELECT DISTINCT customer_id, invoice_no, sale_date FROM purchases)
    ON sale_date BETWEEN day - 89 AND day GROUP BY 1, 2
)
SELECT day AS anchor_date, count(customer_id) AS active_customers, count(*) FILTER (invoices >= 2) AS repeat_customers,
       repeat_customers / nullif(active_customers, 0) AS repeat_rate
FROM buyers GROUP BY day
"""

COHORT_RETENTION = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM ({DIM_CUSTOMER}))
SELECT cohort_month, month_start AS activity_month,
       date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DOUBLE AS revenue,
       active_customers / cohort_size AS retention_rate
FROM ({PURCHASES}) JOIN members USING (customer_id) GROUP BY cohort_month, month_start, cohort_size
"""

VIEW_PURCHASES = f"""
FROM report_views JOIN ({PURCHASES})
ON sale_date BETWEEN coalesce(period_start, DATE '-infinity') AND coalesce(period_end, DATE 'infinity')
"""

COHORT_RETENTION_BY_VIEW = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM ({DIM_CUSTOMER}))
SELECT view_id, cohort_month, month_start AS activity_month,
       date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DOUBLE AS revenue,
       active_customers / cohort_size AS retention_rate
{VIEW_PURCHASES} JOIN members USING (customer_id) GROUP BY view_id, cohort_month, month_start, cohort_size
"""

REVENUE_BRIDGE = f"""
WITH purchases AS ({PURCHASES}),
months AS (SELECT date_trunc('month', snapshot_date)::DATE AS month FROM ({MONTH_ENDS})),
compared AS (
    SELECT month, min(month_start) AS first_month, coalesce(sum(amount) FILTER (month_start = month), 0) AS c,
           coalesce(sum(amount) FILTER (month_start = month - INTERVAL 1 MONTH), 0) AS p
    FROM months JOIN purchases ON month_start <= month GROUP BY month, customer_id
)
SELECT month AS month_start,
       CASE WHEN first_month = month THEN 'new' WHEN p = 0 THEN 'returning' WHEN c = 0 THEN 'silent'
            WHEN c > p THEN 'growing' WHEN c < p THEN 'shrinking' ELSE 'steady' END AS movement,
       count(*) AS customer_count, sum(c)::DOUBLE AS revenue, sum(p)::DOUBLE AS previous_revenue,
       sum(c - p)::DOUBLE AS revenue_change
FROM compared WHERE c > 0 OR p > 0 GROUP BY 1, 2
"""

_REVENUE_RANK = "(dense_rank() OVER (PARTITION BY view_id ORDER BY sum(amount) DESC))::INTEGER AS revenue_rank"

TOP_COUNTRIES = f"""
SELECT view_id, country, sum(amount)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS order_count, {_REVENUE_RANK}
{VIEW_PURCHASES} GROUP BY view_id, top_n, country QUALIFY revenue_rank <= coalesce(top_n, 10)
"""

TOP_PRODUCTS = f"""
WITH best AS (
    SELECT view_id, stock_code, sum(amount)::DOUBLE AS revenue, {_REVENUE_RANK}
    {VIEW_PURCHASES} WHERE stock_code IS NOT NULL
    GROUP BY view_id, top_n, stock_code QUALIFY revenue_rank <= coalesce(top_n, 10)
)
SELECT view_id, stock_code, description, revenue, revenue_rank FROM best JOIN ({DIM_PRODUCT}) USING (stock_code)
"""
