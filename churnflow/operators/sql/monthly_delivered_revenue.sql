-- Master rows, distinct orders, persons and revenue per purchase month.
SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT customer_unique_id) AS persons,
       CAST(sum(CAST(order_value AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM orders_master GROUP BY 1
