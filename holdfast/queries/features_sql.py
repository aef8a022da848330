"""DuckDB reference SQL for the ``features`` queries, joining each snapshot to all prior invoice lines."""

from holdfast.queries.inputs_sql import (
    LAST_SALE_DATE,
    MONTH_ENDS,
    PURCHASES,
    month_ends_sql,
    whole_days_sql,
)

_LIFETIME_COLUMNS = f"""
customer_id, snapshot_date, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
count(DISTINCT invoice_no) AS total_orders, sum(amount)::DOUBLE AS total_revenue, sum(quantity)::BIGINT AS total_items,
count(DISTINCT stock_code) AS unique_skus, {whole_days_sql("max(invoice_date)", "snapshot_date")} AS recency_days,
{whole_days_sql("min(invoice_date)", "max(invoice_date)")} AS tenure_days
"""

_PURCHASES_AS_OF_MONTH_ENDS = (
    f"FROM purchases JOIN ({MONTH_ENDS}) ON invoice_date <= snapshot_date"
)


def _rolling_sql(days: int) -> str:
    window_filter = f"FILTER (invoice_date > snapshot_date - {days})"
    return (
        f"coalesce(sum(amount) {window_filter}, 0)::DOUBLE AS revenue_last_{days}d, "
        f"count(DISTINCT invoice_no) {window_filter} AS orders_last_{days}d"
    )


def _features_sql(
    as_of_query: str, in_lookback: str = "invoice_date >= snapshot_date - 365"
) -> str:
    return f"""
WITH purchases AS ({PURCHASES}), seen AS ({as_of_query}),
lifetime AS (SELECT {_LIFETIME_COLUMNS} FROM seen GROUP BY customer_id, snapshot_date),
rolling AS (SELECT customer_id, snapshot_date, {_rolling_sql(30)}, {_rolling_sql(90)} FROM seen GROUP BY 1, 2),
baskets AS (
    SELECT customer_id, snapshot_date, sum(amount) AS worth, sum(quantity) AS items,
           count(DISTINCT stock_code) AS products, min(invoice_date) AS placed,
           lag(min(invoice_date)) OVER (PARTITION BY customer_id, snapshot_date ORDER BY min(invoice_date)) AS earlier
    FROM seen WHERE {in_lookback} GROUP BY customer_id, snapshot_date, invoice_no
),
habits AS (
    SELECT customer_id, snapshot_date, sum(worth)::DOUBLE / count(*) AS avg_basket_value,
           sum(items)::DOUBLE / count(*) AS avg_items_per_order, sum(products)::DOUBLE / count(*) AS avg_unique_skus,
           sum({whole_days_sql("earlier", "placed")})::DOUBLE / nullif(count(earlier), 0) AS avg_days_between_orders,
           median({whole_days_sql("earlier", "placed")})::DOUBLE AS median_days_between_orders
    FROM baskets GROUP BY 1, 2
)
FROM lifetime LEFT JOIN habits USING (customer_id, snapshot_date) JOIN rolling USING (customer_id, snapshot_date)
"""


def label_sql(table_alias: str, days: str = "90") -> str:
    return f"""
CASE WHEN {table_alias}.snapshot_date + {days} <= {LAST_SALE_DATE} THEN (NOT EXISTS (
    FROM purchases later WHERE later.customer_id = {table_alias}.customer_id
    AND later.sale_date BETWEEN {table_alias}.snapshot_date + 1 AND {table_alias}.snapshot_date + {days}))::INTEGER END
"""


ORDER_ROLLUP = f"""
SELECT customer_id, invoice_no, min(invoice_date) AS order_date, sum(amount)::DOUBLE AS order_revenue,
       sum(quantity)::BIGINT AS order_items, count(DISTINCT stock_code) AS order_unique_skus, count(*) AS line_count
FROM ({PURCHASES}) GROUP BY ALL
"""

LIFETIME_FEATURES = f"""
WITH purchases AS ({PURCHASES}) SELECT {_LIFETIME_COLUMNS} {_PURCHASES_AS_OF_MONTH_ENDS} GROUP BY customer_id, snapshot_date
"""

NET_LIFETIME_FEATURES = f"""
WITH purchases AS (
    SELECT customer_id, invoice_no, invoice_date, invoice_date::DATE AS sale_date, row_number() OVER () AS stock_code,
           coalesce(quantity::DECIMAL(20, 0) * unit_price, 0) AS amount, coalesce(quantity, 0) AS quantity
    FROM invoice_lines WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT {_LIFETIME_COLUMNS} {_PURCHASES_AS_OF_MONTH_ENDS} GROUP BY customer_id, snapshot_date
"""

CUSTOMER_FEATURES = _features_sql(_PURCHASES_AS_OF_MONTH_ENDS)

FEATURES_BACKFILL = _features_sql(
    f"""FROM purchases JOIN ({month_ends_sql("DATE '2024-01-15'", "DATE '2025-05-10'")})
        ON invoice_date <= snapshot_date""",
    in_lookback="true",
)

_PURCHASES_AS_OF_LOOKUPS = """
FROM purchases JOIN (SELECT DISTINCT customer_id, selected_date AS snapshot_date FROM customer_lookups)
USING (customer_id) WHERE invoice_date <= snapshot_date
"""

FEATURES_AT_LOOKUP = f"""
SELECT l.*, f.* EXCLUDE (customer_id, snapshot_date)
FROM customer_lookups l JOIN ({_features_sql(_PURCHASES_AS_OF_LOOKUPS)}) f
ON f.customer_id = l.customer_id AND f.snapshot_date = l.selected_date
"""

CHURN_LABELS = f"""
WITH purchases AS ({PURCHASES})
SELECT customer_id, snapshot_date, total_orders, recency_days, {label_sql("f")} AS churn_label
FROM ({LIFETIME_FEATURES}) f
"""

CHURN_LABELS_ACTIVE = f"""
WITH purchases AS ({PURCHASES}),
active AS (
    SELECT customer_id, snapshot_date, count(DISTINCT invoice_no) AS orders_last_90d
    {_PURCHASES_AS_OF_MONTH_ENDS} WHERE invoice_date > snapshot_date - 90 GROUP BY ALL
)
SELECT *, {label_sql("active")} AS churn_label FROM active
"""

LABEL_WINDOW_COMPARISON = f"""
WITH purchases AS ({PURCHASES}),
trials AS (SELECT customer_id, snapshot_date, unnest([30, 60, 90, 180]) AS window_days FROM ({LIFETIME_FEATURES})),
labeled AS (SELECT *, {label_sql("trials", "window_days")} AS label FROM trials)
SELECT snapshot_date, window_days, count(*) AS customer_count, sum(label)::BIGINT AS churned_count,
       sum(label)::DOUBLE / count(*) AS churn_rate
FROM labeled GROUP BY ALL
"""

STAGE_SUMMARY = f"""
WITH staged AS (
    SELECT 'transactions' AS stage, customer_id, sale_date AS day, NULL AS churn_label FROM ({PURCHASES})
    UNION ALL
    SELECT unnest(['features', 'labeled', 'segments']), customer_id, snapshot_date, churn_label FROM ({CHURN_LABELS})
)
SELECT stage, count(day) AS row_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT last_day(day)) AS month_count, max(day) AS last_date,
       if(stage = 'labeled', count(churn_label), NULL) AS labeled_rows,
       if(stage = 'labeled', count(day) - count(churn_label), NULL) AS unobservable_rows
FROM (SELECT unnest(['transactions', 'features', 'labeled', 'segments']) AS stage) LEFT JOIN staged USING (stage)
GROUP BY stage
"""
