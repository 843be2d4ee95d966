-- The order master: delivered, paid orders with person, state, payment total and first review.
WITH delivered AS (
    SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY customer_id NULLS LAST, order_purchase_timestamp NULLS LAST,
                                       order_delivered_customer_date NULLS LAST) AS pick
    FROM shop_orders
    WHERE order_status = 'delivered'
), parsed AS (
    SELECT order_id, customer_id,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(order_purchase_timestamp, '%Y-%m-%d')) END AS order_purchase_ts,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_delivered_customer_date, '%Y-%m-%d')) END AS delivered_ts
    FROM delivered WHERE pick = 1
), orders AS (
    SELECT order_id, customer_id, order_purchase_ts,
           CAST(date_diff('day', CAST(order_purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS INTEGER) AS delivery_days
    FROM parsed
), totals AS (
    SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(38,10))) AS DOUBLE) AS order_value
    FROM order_payments GROUP BY order_id
), reviews AS (
    SELECT order_id, review_score FROM (
        SELECT order_id, review_score,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_creation_date, '%Y-%m-%d')) END NULLS LAST, review_score NULLS LAST) AS pick
        FROM order_reviews) r
    WHERE pick = 1
)
SELECT o.order_id, o.customer_id, o.order_purchase_ts, o.delivery_days,
       c.customer_unique_id, c.customer_state, t.order_value, r.review_score
FROM orders o
JOIN totals t ON o.order_id = t.order_id AND t.order_value IS NOT NULL
LEFT JOIN reviews r ON o.order_id = r.order_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
