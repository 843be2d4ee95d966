-- Persons and churned persons as labelled at each month end from 2016-09-30 to 2018-09-30.
WITH snaps AS (
    SELECT CAST(last_day(m) AS DATE) AS snapshot
    FROM range(DATE '2016-09-01', DATE '2018-09-02', INTERVAL 1 MONTH) t(m)
), dated AS (
    SELECT customer_unique_id, CAST(order_purchase_ts AS DATE) AS d FROM orders_master
    WHERE order_purchase_ts IS NOT NULL
), per AS (
    SELECT s.snapshot, d.customer_unique_id, count(*) AS frequency,
           date_diff('day', max(d.d), s.snapshot) AS recency
    FROM snaps s JOIN dated d ON d.d <= s.snapshot
    GROUP BY s.snapshot, d.customer_unique_id
)
SELECT s.snapshot, count(p.frequency) AS customers,
       count(*) FILTER (WHERE p.frequency = 1 AND p.recency > 180) AS churned,
       100.0 * count(*) FILTER (WHERE p.frequency = 1 AND p.recency > 180) / nullif(count(p.frequency), 0) AS churn_pct
FROM snaps s LEFT JOIN per p ON s.snapshot = p.snapshot
GROUP BY s.snapshot
