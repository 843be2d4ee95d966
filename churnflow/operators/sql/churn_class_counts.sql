-- Persons per churn label.
SELECT is_churned, count(*) AS customers FROM customer_features GROUP BY is_churned
