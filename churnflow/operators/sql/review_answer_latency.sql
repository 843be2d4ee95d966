-- Reviews, answered reviews and answer delay in days per review score, exact repeats once.
WITH r AS (
    SELECT DISTINCT review_id, order_id, review_score, review_comment_title,
           review_comment_message, review_creation_date, review_answer_timestamp
    FROM order_reviews
), t AS (
    SELECT review_score,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(review_creation_date, '%Y-%m-%d')) END AS asked,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN coalesce(try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(review_answer_timestamp, '%Y-%m-%d')) END AS answered
    FROM r
), d AS (
    SELECT review_score, answered IS NOT NULL AS is_answered,
           (epoch(answered) - epoch(asked)) / 86400.0 AS days
    FROM t
)
SELECT review_score,
       count(*) AS reviews,
       count(*) FILTER (WHERE is_answered) AS answered,
       avg(days) AS mean_answer_days,
       quantile_cont(days, 0.5) AS median_answer_days
FROM d GROUP BY review_score
