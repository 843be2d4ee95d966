-- Per-status 40-bin histograms of each feature on bins shared by both statuses.
WITH x AS (
    SELECT feature, CASE WHEN is_churned = 0 THEN 'Active' WHEN is_churned = 1 THEN 'Churned' END AS status, value AS x
    FROM (
        SELECT is_churned, 'recency_days' AS feature, CAST(recency_days AS DOUBLE) AS value FROM customer_features
        UNION ALL SELECT is_churned, 'frequency', CAST(frequency AS DOUBLE) FROM customer_features
        UNION ALL SELECT is_churned, 'monetary_total', monetary_total FROM customer_features
        UNION ALL SELECT is_churned, 'avg_order_value', avg_order_value FROM customer_features
        UNION ALL SELECT is_churned, 'avg_review_score', avg_review_score FROM customer_features
        UNION ALL SELECT is_churned, 'avg_delivery_days', avg_delivery_days FROM customer_features) u
    WHERE value IS NOT NULL AND NOT isnan(value)
), spec AS (
    SELECT feature, min(x) AS mn, max(x) AS mx,
           CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 39 END AS w
    FROM x GROUP BY feature
), spec2 AS (
    SELECT *, w / 2 + w * floor((mn - w / 2) / w) AS origin FROM spec
), counts AS (
    SELECT x.feature, x.status,
           CAST(CASE WHEN s.w IS NULL THEN 0
                ELSE least(greatest(ceil((x.x - s.origin) / s.w) - 1, 0), 39) END AS INTEGER) AS bin,
           count(*) AS n
    FROM x JOIN spec2 s ON x.feature = s.feature
    WHERE x.status IS NOT NULL
    GROUP BY 1, 2, 3
), grid AS (
    SELECT s.*, st.status, CAST(b.bin AS INTEGER) AS bin
    FROM spec2 s, (VALUES ('Active'), ('Churned')) st(status), range(40) b(bin)
    WHERE s.w IS NOT NULL OR b.bin = 0
)
SELECT g.feature, g.status, g.bin,
       CASE WHEN g.w IS NULL THEN g.mn ELSE g.origin + g.bin * g.w END AS lo,
       CASE WHEN g.w IS NULL THEN g.mx ELSE g.origin + g.bin * g.w + g.w END AS hi,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.feature = c.feature AND g.status = c.status AND g.bin = c.bin
