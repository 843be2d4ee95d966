-- Late and punctual deliveries per purchase month and customer state, with their review scores.
WITH promises AS (
    SELECT order_id, min(CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_estimated_delivery_date, '%Y-%m-%d')) END AS DATE)) AS promised
    FROM shop_orders WHERE order_status = 'delivered' GROUP BY order_id
), timed AS (
    SELECT m.*, CAST(order_purchase_ts AS DATE) + delivery_days - promised AS days_late
    FROM orders_master m LEFT JOIN promises p ON m.order_id = p.order_id
)
SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month, customer_state,
       count(*) AS orders, count(*) FILTER (days_late > 0) AS late,
       count(*) FILTER (days_late <= 0) AS on_time,
       100.0 * count(*) FILTER (days_late > 0) / nullif(count(days_late), 0) AS late_pct,
       avg(days_late) FILTER (days_late > 0) AS avg_days_late,
       avg(review_score) FILTER (days_late > 0) AS late_review_score,
       avg(review_score) FILTER (days_late <= 0) AS on_time_review_score
FROM timed GROUP BY ALL
