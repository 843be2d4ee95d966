-- Persons and summed spend per number of orders.
SELECT frequency, count(*) AS customers,
       CAST(sum(CAST(monetary_total AS DECIMAL(38,10))) AS DOUBLE) AS monetary_total
FROM customer_features GROUP BY frequency
