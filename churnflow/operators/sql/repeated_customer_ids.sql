-- Customer ids on several customer rows.
SELECT customer_id, count(*) AS row_count, count(DISTINCT customer_state) AS state_count,
       count(DISTINCT customer_unique_id) AS person_count
FROM shop_customers GROUP BY customer_id HAVING count(*) >= 2
