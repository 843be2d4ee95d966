-- One row per delivered order with purchase time and delivery days.
WITH delivered AS (
    SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY customer_id NULLS LAST, order_purchase_timestamp NULLS LAST,
                                       order_delivered_customer_date NULLS LAST) AS pick
    FROM shop_orders WHERE order_status = 'delivered'
), parsed AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END AS order_purchase_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_customer_date, '%Y-%m-%d')) END AS delivered_ts
    FROM delivered WHERE pick = 1
)
SELECT order_id, customer_id, order_purchase_ts,
       CAST(date_diff('day', CAST(order_purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_days
FROM parsed
