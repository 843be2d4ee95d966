-- Master orders whose customer id has no customer row.
SELECT m.order_id, m.customer_id, m.order_value FROM orders_master m
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = m.customer_id)
