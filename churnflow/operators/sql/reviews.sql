-- The raw reviews, unchanged.
SELECT * FROM order_reviews
