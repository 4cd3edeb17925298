SELECT
    order_id,
    order_status,
    product_gmv,
    freight_value,
    payment_value,
    payment_value - product_gmv - freight_value AS difference,
    CASE
        WHEN product_gmv IS NULL THEN if(payment_value IS NULL, 'empty', 'no_items')
        WHEN payment_value IS NULL THEN 'no_payment'
        ELSE ['underpaid', 'matched', 'overpaid'][2 + sign(difference)]
    END AS outcome
FROM raw_orders
FULL JOIN (
    SELECT order_id, sum(price) AS product_gmv, sum(freight_value) AS freight_value
    FROM raw_order_items GROUP BY ALL
) USING (order_id)
FULL JOIN (
    SELECT order_id, sum(payment_value) AS payment_value FROM raw_payments GROUP BY ALL
) USING (order_id)
