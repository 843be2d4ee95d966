-- Kaplan-Meier curves per state of each person's latest order.
WITH p AS (
    SELECT s.customer_state, CAST(f.recency_days AS DOUBLE) AS time, f.is_churned
    FROM customer_features f
    LEFT JOIN person_states s ON f.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
    WHERE f.recency_days IS NOT NULL
), t AS (
    SELECT customer_state, time, count(*) FILTER (WHERE is_churned = 1) AS n_event, count(*) AS n_here
    FROM p GROUP BY 1, 2
), r AS (
    SELECT *, sum(n_here) OVER (PARTITION BY customer_state ORDER BY time DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM t
), s AS (
    SELECT *, 1.0 - CAST(n_event AS DOUBLE) / n_risk AS f,
           CAST(n_event AS DOUBLE) / nullif(CAST(n_risk AS DOUBLE) * (n_risk - n_event), 0) AS g
    FROM r
), c AS (
    SELECT *,
           sum(CASE WHEN f <= 0 THEN 1 ELSE 0 END) OVER w AS zeros,
           sum(CASE WHEN f > 0 THEN ln(f) ELSE 0 END) OVER w AS logs,
           sum(coalesce(g, 0)) OVER w AS v
    FROM s WINDOW w AS (PARTITION BY customer_state ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), k AS (
    SELECT *, CASE WHEN zeros > 0 THEN 0.0 ELSE exp(logs) END AS surv FROM c
)
SELECT customer_state, time, CAST(n_risk AS BIGINT) AS n_risk, n_event, surv,
       CASE WHEN surv > 0 THEN surv / exp(1.959964 * sqrt(v)) END AS lower,
       CASE WHEN surv > 0 THEN least(1.0, surv * exp(1.959964 * sqrt(v))) END AS upper
FROM k
