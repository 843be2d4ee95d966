-- Retention and band at 30, 90, 180, 365 and 730 days.
WITH h AS (SELECT * FROM (VALUES (30), (90), (180), (365), (730)) v(horizon)),
pick AS (
    SELECT h.horizon, arg_max(c.surv, c.time) AS surv, arg_max(c.lower, c.time) AS lower,
           arg_max(c.upper, c.time) AS upper, max(c.time) AS t
    FROM h LEFT JOIN retention_curve c ON c.time <= h.horizon GROUP BY h.horizon
)
SELECT p.horizon, CASE WHEN p.t IS NULL THEN 1.0 ELSE p.surv END AS surv,
       CASE WHEN p.t IS NULL THEN 1.0 ELSE p.lower END AS lower,
       CASE WHEN p.t IS NULL THEN 1.0 ELSE p.upper END AS upper,
       (SELECT count(*) FROM customer_features f WHERE f.recency_days >= p.horizon) AS at_risk
FROM pick p
