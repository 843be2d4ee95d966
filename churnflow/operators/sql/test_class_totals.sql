-- Churned and active persons in the held-out set.
SELECT count(*) AS test_rows, count(*) FILTER (WHERE f.is_churned = 1) AS n_pos,
       count(*) FILTER (WHERE f.is_churned = 0) AS n_neg
FROM customer_features f JOIN person_split s
  ON f.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
WHERE s.split = 'test'
