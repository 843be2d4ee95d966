-- Features per month end and person from what was known by then, and whether they order again.
WITH cuts AS (
    SELECT last_day(CAST(m AS DATE)) AS cut_off
    FROM range(DATE '2016-09-01', DATE '2018-04-01', INTERVAL 1 MONTH) t(m)
), bought AS (
    SELECT order_id, customer_unique_id, CAST(order_purchase_ts AS DATE) AS d, delivery_days, order_value
    FROM orders_master WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL
), known_reviews AS (
    SELECT cut_off, order_id, review_score FROM (
        SELECT cut_off, order_id, review_score,
               row_number() OVER (PARTITION BY cut_off, order_id ORDER BY
                   CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_creation_date, '%Y-%m-%d')) END NULLS LAST, review_score NULLS LAST) AS pick
        FROM order_reviews JOIN cuts ON CAST(CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(review_answer_timestamp, '%Y-%m-%d')) END AS DATE) <= cut_off)
    WHERE pick = 1
), later AS (
    SELECT DISTINCT cut_off, customer_unique_id FROM bought JOIN cuts ON d - cut_off BETWEEN 1 AND 180
), features AS (
    SELECT c.cut_off, customer_unique_id, CAST(c.cut_off - max(d) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(CAST(order_value AS DECIMAL(38,10))) AS DOUBLE) AS monetary_total,
           avg(order_value) AS avg_order_value, avg(review_score) AS avg_review_score,
           avg(delivery_days) FILTER (d + delivery_days <= c.cut_off) AS avg_delivery_days
    FROM bought b JOIN cuts c ON d <= c.cut_off
    LEFT JOIN known_reviews k ON k.order_id = b.order_id AND k.cut_off = c.cut_off
    GROUP BY c.cut_off, customer_unique_id
)
SELECT f.*, CASE WHEN l.customer_unique_id IS NULL THEN 1 ELSE 0 END AS churned_next
FROM features f LEFT JOIN later l ON f.cut_off = l.cut_off AND f.customer_unique_id = l.customer_unique_id
