-- Delivered orders without any non-NULL payment value.
WITH delivered AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_status = 'delivered'),
paid AS (SELECT order_id, count(*) AS payment_rows, count(payment_value) AS vals
         FROM order_payments GROUP BY order_id)
SELECT d.order_id, coalesce(p.payment_rows, 0) AS payment_rows
FROM delivered d LEFT JOIN paid p ON d.order_id = p.order_id
WHERE coalesce(p.vals, 0) = 0
