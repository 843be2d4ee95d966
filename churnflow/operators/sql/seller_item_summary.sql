-- Items, distinct orders, revenue and freight per seller, exact repeated item rows once.
SELECT seller_id,
       count(*) AS items,
       count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(freight_value AS DECIMAL(38,10))) AS DOUBLE) AS freight,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_items
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
                      price, freight_value
      FROM order_items) i
GROUP BY seller_id
