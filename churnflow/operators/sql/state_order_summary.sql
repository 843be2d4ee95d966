-- Orders, persons, revenue and service averages per customer state.
SELECT customer_state, count(*) AS orders, count(DISTINCT customer_unique_id) AS persons,
       CAST(sum(CAST(order_value AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       avg(CAST(review_score AS DOUBLE)) AS avg_review_score,
       avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days
FROM orders_master GROUP BY customer_state
