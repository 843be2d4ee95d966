-- Smallest times where surv, upper and lower reach 0.5.
SELECT min(time) FILTER (WHERE surv <= 0.5) AS median_time,
       min(time) FILTER (WHERE upper <= 0.5) AS lower_time,
       min(time) FILTER (WHERE lower <= 0.5 OR lower IS NULL) AS upper_time
FROM retention_curve
