-- Returning persons and spend per month of first purchase and month since.
WITH used AS (
    SELECT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month,
           CAST(order_value AS DECIMAL(38,10)) AS v
    FROM orders_master WHERE customer_unique_id IS NOT NULL AND order_purchase_ts IS NOT NULL
), firsts AS (
    SELECT person, min(month) AS cohort FROM used GROUP BY person
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
), grid AS (
    SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM used)) + 1)) AS period
    FROM sizes
), seen AS (
    SELECT cohort, date_diff('month', cohort, month) AS period, count(DISTINCT person) AS persons,
           CAST(sum(v) AS DOUBLE) AS revenue
    FROM used JOIN firsts USING (person) GROUP BY ALL
)
SELECT cohort, CAST(period AS INTEGER) AS period, cohort_size, coalesce(persons, 0) AS persons,
       100.0 * coalesce(persons, 0) / cohort_size AS retention_pct, coalesce(revenue, 0.0) AS revenue
FROM grid LEFT JOIN seen USING (cohort, period)
