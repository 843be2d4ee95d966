-- Scores 1 to 5 by the share of persons with a strictly worse value.
WITH v AS (SELECT customer_unique_id, recency_days AS r, frequency AS f, round(monetary_total, 2) AS m
           FROM customer_features)
SELECT customer_unique_id,
       CASE WHEN r IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY r DESC NULLS LAST) - 1)
            // count(r) OVER () AS INTEGER) END AS recency_score,
       CASE WHEN f IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY f NULLS LAST) - 1)
            // count(f) OVER () AS INTEGER) END AS frequency_score,
       CASE WHEN m IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY m NULLS LAST) - 1)
            // count(m) OVER () AS INTEGER) END AS monetary_score
FROM v
