-- Order ids on two or more raw rows.
SELECT order_id, count(*) AS row_count, count(DISTINCT order_status) AS status_count,
       coalesce(bool_or(order_status = 'delivered'), false) AS has_delivered
FROM shop_orders GROUP BY order_id HAVING count(*) >= 2
