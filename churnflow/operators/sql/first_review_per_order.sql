-- The earliest requested review's score per reviewed order.
SELECT order_id, review_score FROM (
    SELECT order_id, review_score,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_creation_date, '%Y-%m-%d')) END NULLS LAST, review_score NULLS LAST) AS pick
    FROM order_reviews) r
WHERE pick = 1
