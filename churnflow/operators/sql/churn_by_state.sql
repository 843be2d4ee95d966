-- Persons, churned persons, churn percentage and spend per state of the latest order.
SELECT s.customer_state, count(*) AS customers, count(*) FILTER (WHERE f.is_churned = 1) AS churned,
       100.0 * count(*) FILTER (WHERE f.is_churned = 1) / count(*) AS churn_pct,
       CAST(sum(CAST(f.monetary_total AS DECIMAL(38,10))) AS DOUBLE) AS monetary_total
FROM customer_features f
LEFT JOIN person_states s ON f.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
GROUP BY s.customer_state
