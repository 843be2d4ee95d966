-- Largest gap between each feature's cumulative shares at a month end and at the baseline.
WITH long AS (
    SELECT cut_off, feature, round(v, 6) AS v FROM (
        SELECT cut_off, unnest([
            {'feature': 'recency_days', 'v': CAST(recency_days AS DOUBLE)},
            {'feature': 'frequency', 'v': CAST(frequency AS DOUBLE)},
            {'feature': 'monetary_total', 'v': monetary_total},
            {'feature': 'avg_order_value', 'v': avg_order_value},
            {'feature': 'avg_review_score', 'v': avg_review_score},
            {'feature': 'avg_delivery_days', 'v': avg_delivery_days}], recursive := true)
        FROM churn_frame WHERE cut_off >= DATE '2017-09-30')
), cuts AS (
    SELECT last_day(CAST(m AS DATE)) AS cut_off
    FROM range(DATE '2017-09-01', DATE '2018-04-01', INTERVAL 1 MONTH) t(m)
), names AS (
    SELECT unnest(['recency_days', 'frequency', 'monetary_total', 'avg_order_value',
                   'avg_review_score', 'avg_delivery_days']) AS feature
), points AS (
    SELECT DISTINCT feature, v FROM long WHERE v IS NOT NULL
), counts AS (
    SELECT c.cut_off, p.feature, p.v, count(l.v) AS n
    FROM points p CROSS JOIN cuts c
    LEFT JOIN long l ON l.feature = p.feature AND l.v = p.v AND l.cut_off = c.cut_off GROUP BY ALL
), shares AS (
    SELECT cut_off, feature, v, sum(n) OVER (PARTITION BY cut_off, feature ORDER BY v)
           / CAST(nullif(sum(n) OVER (PARTITION BY cut_off, feature), 0) AS DOUBLE) AS share
    FROM counts
), gaps AS (
    SELECT a.cut_off, a.feature, max(abs(a.share - b.share)) AS distance
    FROM shares a JOIN shares b ON a.feature = b.feature AND a.v = b.v AND b.cut_off = DATE '2017-09-30'
    GROUP BY ALL
), sizes AS (
    SELECT cut_off, feature, count(*) AS persons, count(*) - count(v) AS missing FROM long GROUP BY ALL
)
SELECT c.cut_off, n.feature, coalesce(persons, 0) AS persons, coalesce(missing, 0) AS missing, distance
FROM cuts c CROSS JOIN names n LEFT JOIN sizes s ON s.cut_off = c.cut_off AND s.feature = n.feature
LEFT JOIN gaps g ON g.cut_off = c.cut_off AND g.feature = n.feature
