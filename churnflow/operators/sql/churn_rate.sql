-- Persons, churned persons and churned percentage.
SELECT count(*) AS customers, count(*) FILTER (WHERE is_churned = 1) AS churned,
       100.0 * count(*) FILTER (WHERE is_churned = 1) / nullif(count(*), 0) AS churn_pct
FROM customer_features
