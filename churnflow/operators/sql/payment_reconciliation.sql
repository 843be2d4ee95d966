-- Item cost and payments per order, each item and payment once, and what repeated payment rows add.
WITH items AS (
    SELECT order_id, CASE WHEN count(*) = count(price) THEN
           sum(CAST(price AS DECIMAL(18,4)) + CAST(freight_value AS DECIMAL(18,4))) END AS item
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) GROUP BY order_id
), payments AS (
    SELECT order_id, sum(v) AS paid, sum(v * (copies - 1)) AS repeated, count(*) > count(v) AS unknown
    FROM (SELECT order_id, payment_sequential, CAST(any_value(payment_value) AS DECIMAL(18,4)) AS v,
                 count(*) AS copies FROM order_payments GROUP BY ALL)
    GROUP BY order_id
)
SELECT order_id, CAST(round(item, 2) AS DOUBLE) AS item_total, CAST(round(paid, 2) AS DOUBLE) AS paid_total,
       CAST(round(coalesce(repeated, 0), 2) AS DOUBLE) AS repeated_value,
       CASE WHEN NOT unknown THEN CAST(round(paid - item, 2) AS DOUBLE) END AS difference
FROM items FULL JOIN payments USING (order_id)
