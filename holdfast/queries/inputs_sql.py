"""Shared DuckDB SQL fragments for inputs and business rules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def id_sql(expr: str) -> str:
    return rf"nullif(regexp_replace({strip_sql(expr)}, '\.0$', ''), '')"


def number_sql(expr: str) -> str:
    numeric_text = (
        rf"regexp_extract({strip_sql(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    )
    return f"CASE WHEN isfinite(TRY_CAST({numeric_text} AS DOUBLE)) THEN TRY_CAST({numeric_text} AS DOUBLE) END"


def whole_days_sql(start: str, end: str) -> str:
    return (
        f"((epoch_us({end}::TIMESTAMP) - epoch_us({start}::TIMESTAMP)) // 86400000000)"
    )


def month_ends_sql(start: str, end: str, source: str = "") -> str:
    months = f"generate_series(date_trunc('month', {start}), date_trunc('month', {end}), INTERVAL 1 MONTH)"
    return f"SELECT last_day(unnest({months})) AS snapshot_date {source and 'FROM ' + source}"


PURCHASES = """
SELECT *, quantity::DECIMAL(20, 0) * unit_price AS amount, invoice_date::DATE AS sale_date,
       date_trunc('month', invoice_date)::DATE AS month_start
FROM invoice_lines
WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
  AND quantity > 0 AND unit_price > 0
"""

MONTH_ENDS = month_ends_sql("min(sale_date)", "max(sale_date)", "purchases")

CALENDAR_DAYS = "SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS day FROM purchases"

LAST_SALE_DATE = "(SELECT max(sale_date) FROM purchases)"

LATEST_SNAPSHOT = "(SELECT max(snapshot_date) FROM score_history)"

RISK_BUCKET = """
CASE WHEN churn_probability >= 0.8 THEN 'High' WHEN churn_probability >= 0.5 THEN 'Medium' ELSE 'Low' END
"""

NORMALIZED_SEGMENT = f"nullif(lower({strip_sql('segment')}), '')"

SEGMENT_THRESHOLD = f"""
CASE WHEN {NORMALIZED_SEGMENT} IN ('champions', 'loyal') THEN 0.3
     WHEN {NORMALIZED_SEGMENT} IN ('at risk', 'hibernating', 'lost', 'about to sleep') THEN 0.7 ELSE 0.5 END::DOUBLE
"""
