-- Kaplan-Meier curve over recency days, churn as the event, with a log-scale 95 % band.
WITH t AS (
    SELECT CAST(recency_days AS DOUBLE) AS time,
           count(*) FILTER (WHERE is_churned = 1) AS n_event,
           count(*) FILTER (WHERE is_churned <> 1) AS n_censor,
           count(*) AS n_here
    FROM customer_features WHERE recency_days IS NOT NULL GROUP BY 1
), r AS (
    SELECT *, sum(n_here) OVER (ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_risk FROM t
), s AS (
    SELECT *, 1.0 - CAST(n_event AS DOUBLE) / n_risk AS f,
           CAST(n_event AS DOUBLE) / nullif(CAST(n_risk AS DOUBLE) * (n_risk - n_event), 0) AS g
    FROM r
), c AS (
    SELECT *,
           sum(CASE WHEN f <= 0 THEN 1 ELSE 0 END) OVER w AS zeros,
           sum(CASE WHEN f > 0 THEN ln(f) ELSE 0 END) OVER w AS logs,
           sum(coalesce(g, 0)) OVER w AS v
    FROM s WINDOW w AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), k AS (
    SELECT *, CASE WHEN zeros > 0 THEN 0.0 ELSE exp(logs) END AS surv FROM c
)
SELECT time, CAST(n_risk AS BIGINT) AS n_risk, n_event, n_censor, surv,
       CASE WHEN surv > 0 THEN least(1.0, surv * exp(1.959964 * sqrt(v))) END AS upper,
       CASE WHEN surv > 0 THEN surv / exp(1.959964 * sqrt(v)) END AS lower
FROM k
