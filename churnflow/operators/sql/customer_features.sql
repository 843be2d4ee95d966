-- Per-person recency, frequency, money and service features with the churn label.
WITH rolled AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', max(CAST(order_purchase_ts AS DATE)), DATE '2018-10-17') AS INTEGER) AS recency_days,
           count(order_id) AS frequency,
           CAST(sum(CAST(order_value AS DECIMAL(38,10))) AS DOUBLE) AS monetary_total,
           CAST(sum(CAST(order_value AS DECIMAL(38,10))) AS DOUBLE) / count(order_value) AS avg_order_value,
           avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
           avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days
    FROM orders_master
    GROUP BY customer_unique_id
)
SELECT *, CASE WHEN frequency = 1 AND recency_days > 180 THEN 1 ELSE 0 END AS is_churned
FROM rolled
