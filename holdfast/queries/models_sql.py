"""DuckDB SQL equivalents of the ``models`` queries that do not require a trained model."""

from holdfast.model.inputs import MODEL_FEATURES
from holdfast.queries.campaigns_sql import SCORES_WITH_DECISIONS
from holdfast.queries.features_sql import CHURN_LABELS, CUSTOMER_FEATURES, label_sql
from holdfast.queries.inputs_sql import PURCHASES

FEATURE_MATRIX = f"""
WITH purchases AS ({PURCHASES})
SELECT customer_id, snapshot_date, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in MODEL_FEATURES)},
       {label_sql("f")} AS churn_label
FROM ({CUSTOMER_FEATURES}) f
"""

TEMPORAL_SPLIT = f"""
WITH labeled AS ({CHURN_LABELS}),
aged AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM labeled WHERE churn_label IS NOT NULL),
cutoff AS (
    SELECT if(max(age) > 3 AND count(DISTINCT churn_label) FILTER (age <= 3) = 2,
              min(snapshot_date) FILTER (age <= 3), max(snapshot_date))
    FROM aged
)
SELECT *, CASE WHEN churn_label IS NULL THEN 'unlabeled' WHEN snapshot_date < cutoff_date THEN 'train'
               ELSE 'test' END AS split_name
FROM (SELECT customer_id, snapshot_date, churn_label, (FROM cutoff) AS cutoff_date FROM labeled)
"""

PURGED_TEMPORAL_SPLIT = f"""
SELECT customer_id, snapshot_date, churn_label, snapshot_date + 90 AS label_window_end, cutoff_date,
       if(split_name = 'train' AND label_window_end > cutoff_date, 'purged', split_name) AS split_name
FROM ({TEMPORAL_SPLIT})
"""

FEATURE_DRIFT = f"""
WITH marked AS MATERIALIZED (FROM ({FEATURE_MATRIX}) JOIN ({TEMPORAL_SPLIT}) USING (customer_id, snapshot_date)),
long AS (
    SELECT snapshot_date, split_name = 'train' AS trains, unnest({list(MODEL_FEATURES)}) AS feature,
           unnest([{", ".join(MODEL_FEATURES)}]) AS value
    FROM marked
),
baseline AS (
    SELECT feature, avg(value) AS train_mean, count(*) AS n, list(value ORDER BY value) AS ordered
    FROM long WHERE trains GROUP BY 1
),
cut AS (SELECT feature, train_mean, n, [ordered[(k * n + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
binned AS (
    SELECT *, len([c FOR c IN cuts IF value - c > 1e-7]) AS own_bin, unnest(range(10)) AS bin
    FROM long LEFT JOIN cut USING (feature)
),
shares AS (
    SELECT snapshot_date, feature, train_mean, count(*) AS row_count, avg(value) AS mean_value,
           greatest(count(*) FILTER (own_bin = bin) / count(*), 1e-4) AS a,
           greatest(sum(count(*) FILTER (own_bin = bin AND trains)) OVER (PARTITION BY feature, bin) / n, 1e-4) AS b
    FROM binned GROUP BY snapshot_date, feature, train_mean, n, bin
)
SELECT snapshot_date, feature, row_count, any_value(mean_value) AS mean_value, train_mean,
       sum((a - b) * ln(a / b)) FILTER (train_mean IS NOT NULL) AS stability_index
FROM shares GROUP BY snapshot_date, feature, row_count, train_mean
"""

_LABELED_SCORES = f"""
WITH purchases AS ({PURCHASES})
FROM (SELECT *, {label_sql("s")} AS churned FROM ({SCORES_WITH_DECISIONS}) s) WHERE churned IS NOT NULL
"""

RANKING_METRICS = f"""
WITH grouped AS (
    SELECT unnest([snapshot_date, NULL]) AS day, churn_probability AS p, churned FROM ({_LABELED_SCORES})
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY day ORDER BY p) + (count(*) OVER (PARTITION BY day, p) - 1) / 2 AS midrank,
           avg(churned) OVER (PARTITION BY day ORDER BY p DESC) AS precision_here
    FROM grouped
)
SELECT day AS snapshot_date, count(*) AS row_count, sum(churned)::BIGINT AS churned_count,
       (sum(midrank * churned) - churned_count * (churned_count + 1) / 2)
           / nullif(churned_count * (row_count - churned_count), 0) AS roc_auc,
       avg(precision_here) FILTER (churned = 1) AS average_precision
FROM ranked GROUP BY day
"""

RISK_BUCKET_OUTCOMES = f"""
SELECT snapshot_date, risk_bucket, count(*) AS customer_count, sum(churned)::BIGINT AS churned_count,
       churned_count / customer_count AS churn_rate, avg(churn_probability) AS avg_probability
FROM ({_LABELED_SCORES}) GROUP BY 1, 2
"""

TARGETING_OUTCOMES = f"""
SELECT snapshot_date, sum(action_flag_top15)::BIGINT AS target_count, sum(churned)::BIGINT AS churned_count,
       sum(action_flag_top15 * churned)::BIGINT AS hit_count, hit_count / target_count AS hit_rate,
       sum(coalesce(total_revenue, 0) * churned)::DOUBLE AS churned_revenue,
       sum(coalesce(total_revenue, 0) * churned * action_flag_top15)::DOUBLE AS hit_revenue,
       hit_revenue / nullif(churned_revenue, 0) AS revenue_capture
FROM ({_LABELED_SCORES}) GROUP BY 1
"""
