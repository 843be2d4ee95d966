-- Rows and orders per raw status text.
SELECT order_status, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY order_status
