-- Presence, NULL and bad-value counts of the columns the order master needs.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, true AS present, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(order_id, '\s*')) AS bad FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id', true, count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(customer_id, '\s*')) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_status', true, count(*), count(*) FILTER (WHERE order_status IS NULL),
       count(*) FILTER (WHERE regexp_full_match(order_status, '\s*')) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp', true, count(*),
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL),
       count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END) IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_delivered_customer_date', true, count(*),
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL),
       count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_customer_date, '%Y-%m-%d')) END) IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_customers', 'customer_id', true, count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(customer_id, '\s*')) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_unique_id', true, count(*), count(*) FILTER (WHERE customer_unique_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(customer_unique_id, '\s*')) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_state', true, count(*), count(*) FILTER (WHERE customer_state IS NULL),
       count(*) FILTER (WHERE regexp_full_match(customer_state, '\s*')) FROM shop_customers
UNION ALL SELECT 'order_payments', 'order_id', true, count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(order_id, '\s*')) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_value', true, count(*), count(*) FILTER (WHERE payment_value IS NULL), 0 FROM order_payments
UNION ALL SELECT 'order_reviews', 'order_id', true, count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(order_id, '\s*')) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_score', true, count(*), count(*) FILTER (WHERE review_score IS NULL), 0 FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_creation_date', true, count(*),
       count(*) FILTER (WHERE review_creation_date IS NULL),
       count(*) FILTER (WHERE review_creation_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_creation_date, '%Y-%m-%d')) END) IS NULL) FROM order_reviews
