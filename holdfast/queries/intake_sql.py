"""DuckDB SQL equivalents of the ``intake`` queries."""

from holdfast.queries.inputs_sql import (
    PURCHASES,
    RISK_BUCKET,
    id_sql,
    number_sql,
    strip_sql,
)


def _normalize_null_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN {column} END"


_VALIDATED_LINES = rf"""
WITH parsed AS (
    SELECT *, {strip_sql("invoicedate")} AS moment,
           CASE WHEN regexp_full_match(moment, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                THEN try_strptime(moment, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(moment, '\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_strptime(replace(regexp_replace(moment, '(Z|[+-]\d\d:\d\d)$', ''), 'T', ' '),
                                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
           END AS sold_at,
           {id_sql(_normalize_null_sql("customer_id"))} AS buyer, {number_sql("quantity")} AS units, {number_sql("price")} AS each
    FROM raw_lines
)
SELECT *, CASE WHEN sold_at IS NULL OR year(sold_at) < 1 THEN 'bad_date' WHEN buyer IS NULL THEN 'no_customer'
               WHEN {_normalize_null_sql("invoice")} IS NULL THEN 'no_invoice' WHEN units IS NULL THEN 'bad_quantity'
               WHEN each IS NULL THEN 'bad_price' WHEN units <= 0 THEN 'quantity_not_positive'
               WHEN each <= 0 THEN 'price_not_positive' END AS reason
FROM parsed
"""

CLEAN_TRANSACTIONS = f"""
SELECT sold_at AS invoice_date, invoice AS invoice_no, buyer AS customer_id, {_normalize_null_sql("stockcode")} AS stock_code,
       {_normalize_null_sql("description")} AS description, units AS quantity, each AS unit_price, units * each AS total_price,
       {_normalize_null_sql("country")} AS country
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, reason
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

TABLE_ROUNDTRIP = f"""
SELECT invoice_date, invoice_no, customer_id, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity, unit_price::DOUBLE AS unit_price,
       amount::DOUBLE AS total_price, nullif(country, '') AS country
FROM ({PURCHASES}) WHERE invoice_no <> ''
"""

PARSED_UPLOADS = rf"""
SELECT * REPLACE (
    {id_sql("customer_id")} AS customer_id,
    try_strptime(regexp_extract({strip_sql("snapshot_date")}, '^\d{{4}}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS snapshot_date,
    {number_sql("churn_probability")} AS churn_probability,
    {number_sql("recencydays")} AS recencydays,
    {number_sql("frequency")} AS frequency)
FROM score_uploads
"""

SCORE_UPLOAD_VALIDATION = f"""
WITH judged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN snapshot_date IS NULL THEN 'bad_date'
                   WHEN churn_probability IS NULL THEN 'bad_probability'
                   WHEN churn_probability NOT BETWEEN 0 AND 1 THEN 'out_of_range' END AS fault
    FROM ({PARSED_UPLOADS})
)
SELECT upload_id, customer_id, snapshot_date, churn_probability,
       coalesce(fault, if(row_number() OVER newest_first = 1, 'accepted', 'superseded')) AS status
FROM judged
WINDOW newest_first AS (PARTITION BY customer_id, snapshot_date, fault ORDER BY received_at DESC, upload_id DESC)
"""

SCORE_HISTORY_MERGE = f"""
WITH stored AS (SELECT customer_id::VARCHAR AS customer_id, snapshot_date, churn_probability FROM score_history),
accepted AS (FROM ({SCORE_UPLOAD_VALIDATION}) WHERE status = 'accepted'),
merged AS (
    SELECT customer_id, snapshot_date, coalesce(a.churn_probability, s.churn_probability) AS churn_probability,
           upload_id, CASE WHEN upload_id IS NULL THEN 'kept' WHEN s.churn_probability IS NULL THEN 'inserted'
                           ELSE 'updated' END AS row_state
    FROM stored s FULL JOIN accepted a USING (customer_id, snapshot_date)
)
SELECT customer_id, snapshot_date, churn_probability, {RISK_BUCKET} AS risk_bucket, upload_id, row_state FROM merged
"""
