-- Features as doubles with gaps filled by each feature's median over all persons.
WITH m AS (SELECT
    quantile_cont(CAST(recency_days AS DOUBLE), 0.5) AS recency_days,
    quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS frequency,
    quantile_cont(monetary_total, 0.5) AS monetary_total,
    quantile_cont(avg_order_value, 0.5) AS avg_order_value,
    quantile_cont(avg_review_score, 0.5) AS avg_review_score,
    quantile_cont(avg_delivery_days, 0.5) AS avg_delivery_days
    FROM customer_features)
SELECT f.customer_unique_id,
       coalesce(CAST(f.recency_days AS DOUBLE), m.recency_days) AS recency_days,
       coalesce(CAST(f.frequency AS DOUBLE), m.frequency) AS frequency,
       coalesce(f.monetary_total, m.monetary_total) AS monetary_total,
       coalesce(f.avg_order_value, m.avg_order_value) AS avg_order_value,
       coalesce(f.avg_review_score, m.avg_review_score) AS avg_review_score,
       coalesce(f.avg_delivery_days, m.avg_delivery_days) AS avg_delivery_days,
       CAST(f.is_churned AS INTEGER) AS is_churned
FROM customer_features f, m
