-- Raw order rows with a present but malformed purchase or delivery time.
SELECT order_id, order_status, 'order_purchase_timestamp' AS bad_column, order_purchase_timestamp AS bad_value
FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL AND NOT regexp_full_match(order_purchase_timestamp, '\s*')
  AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END) IS NULL
UNION ALL
SELECT order_id, order_status, 'order_delivered_customer_date', order_delivered_customer_date
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND NOT regexp_full_match(order_delivered_customer_date, '\s*')
  AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_customer_date, '%Y-%m-%d')) END) IS NULL
