-- Late deliveries, review scores and freight share per seller and purchase month.
WITH sold AS (
    SELECT order_id, seller_id, sum(price) AS price,
           sum(freight_value) FILTER (price IS NOT NULL) AS freight
    FROM (SELECT DISTINCT ON (order_id, order_item_id) order_id, seller_id,
                 CAST(price AS DECIMAL(18, 2)) AS price, CAST(freight_value AS DECIMAL(18, 2)) AS freight_value
          FROM order_items ORDER BY order_id, order_item_id, seller_id)
    GROUP BY order_id, seller_id
), promises AS (
    SELECT order_id, min(CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_estimated_delivery_date, '%Y-%m-%d')) END AS DATE)) AS promised
    FROM shop_orders WHERE order_status = 'delivered' GROUP BY order_id
), timed AS (
    SELECT s.*, d.order_purchase_ts, r.review_score,
           CAST(d.order_purchase_ts AS DATE) + d.delivery_days - p.promised AS days_late
    FROM sold s JOIN dedup_delivered_orders d ON s.order_id = d.order_id
    LEFT JOIN promises p ON s.order_id = p.order_id
    LEFT JOIN first_review_per_order r ON s.order_id = r.order_id
)
SELECT seller_id, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month,
       count(*) AS orders, count(*) FILTER (days_late > 0) AS late,
       100.0 * count(*) FILTER (days_late > 0) / nullif(count(days_late), 0) AS late_pct,
       avg(review_score) AS avg_review_score,
       100 * CAST(sum(freight) AS DOUBLE) / nullif(CAST(sum(price) + sum(freight) AS DOUBLE), 0) AS freight_pct
FROM timed GROUP BY ALL
