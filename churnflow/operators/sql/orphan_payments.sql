-- Payment rows whose order id is on no order row.
SELECT p.* FROM order_payments p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
