-- Master rows delivered before their purchase day.
SELECT order_id, customer_unique_id, delivery_days FROM orders_master WHERE delivery_days < 0
