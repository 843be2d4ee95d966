-- Rank persons by md5('42:' || id) then id; the first floor(0.8 n) are 'train'.
WITH ranked AS (
    SELECT customer_unique_id,
           row_number() OVER (ORDER BY md5('42:' || coalesce(customer_unique_id, '')), customer_unique_id NULLS LAST) AS rank,
           count(*) OVER () AS n
    FROM customer_features)
SELECT customer_unique_id, rank,
       CASE WHEN rank <= floor(n * 4 / 5) THEN 'train' ELSE 'test' END AS split
FROM ranked
