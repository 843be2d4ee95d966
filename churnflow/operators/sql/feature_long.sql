-- The six features as (feature, value) rows, NaN treated as missing.
SELECT feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM (
    SELECT 'recency_days' AS feature, CAST(recency_days AS DOUBLE) AS value FROM customer_features
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM customer_features
    UNION ALL SELECT 'monetary_total', monetary_total FROM customer_features
    UNION ALL SELECT 'avg_order_value', avg_order_value FROM customer_features
    UNION ALL SELECT 'avg_review_score', avg_review_score FROM customer_features
    UNION ALL SELECT 'avg_delivery_days', avg_delivery_days FROM customer_features) l
