-- Features imputed with medians over the training persons only.
WITH l AS (
    SELECT f.*, s.split FROM customer_features f JOIN person_split s
      ON f.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
), m AS (SELECT
    quantile_cont(CAST(recency_days AS DOUBLE), 0.5) AS recency_days,
    quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS frequency,
    quantile_cont(monetary_total, 0.5) AS monetary_total,
    quantile_cont(avg_order_value, 0.5) AS avg_order_value,
    quantile_cont(avg_review_score, 0.5) AS avg_review_score,
    quantile_cont(avg_delivery_days, 0.5) AS avg_delivery_days
    FROM l WHERE split = 'train')
SELECT l.customer_unique_id, l.split,
       coalesce(CAST(l.recency_days AS DOUBLE), m.recency_days) AS recency_days,
       coalesce(CAST(l.frequency AS DOUBLE), m.frequency) AS frequency,
       coalesce(l.monetary_total, m.monetary_total) AS monetary_total,
       coalesce(l.avg_order_value, m.avg_order_value) AS avg_order_value,
       coalesce(l.avg_review_score, m.avg_review_score) AS avg_review_score,
       coalesce(l.avg_delivery_days, m.avg_delivery_days) AS avg_delivery_days,
       CAST(l.is_churned AS INTEGER) AS is_churned
FROM l, m
