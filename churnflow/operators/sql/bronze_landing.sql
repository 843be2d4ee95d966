-- Rows of each raw table as landed unchanged.
SELECT 'orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'customers', count(*) FROM shop_customers
UNION ALL SELECT 'items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM order_payments
UNION ALL SELECT 'reviews', count(*) FROM order_reviews
