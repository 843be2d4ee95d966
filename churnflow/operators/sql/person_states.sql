-- Each person's state: that of their latest order, ties to the smallest state, NULLs last.
SELECT customer_unique_id, customer_state FROM (
    SELECT customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY order_purchase_ts DESC NULLS LAST, customer_state NULLS LAST) AS pick
    FROM orders_master) s
WHERE pick = 1
