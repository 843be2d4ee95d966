-- Typed times of every raw order row.
SELECT order_id, order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END AS purchase_ts,
       CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S'), try_strptime(order_approved_at, '%Y-%m-%d')) END AS approved_ts,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_carrier_date, '%Y-%m-%d')) END AS carrier_ts,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_customer_date, '%Y-%m-%d')) END AS delivered_ts,
       CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_estimated_delivery_date, '%Y-%m-%d')) END AS DATE) AS estimated_date,
       CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END AS DATE) AS purchase_date
FROM shop_orders
