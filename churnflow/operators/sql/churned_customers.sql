-- Persons labelled churned, with what they were worth.
SELECT customer_unique_id, recency_days, frequency, monetary_total
FROM customer_features WHERE is_churned = 1
