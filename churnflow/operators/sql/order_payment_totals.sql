-- Total paid per order id.
SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS order_value
FROM order_payments GROUP BY order_id
