-- uses: order_details
SELECT
    primary_payment_type,
    count(*) AS orders,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS product_gmv,
    round(CAST(avg(gmv) AS DECIMAL(28, 9)), 2)::DOUBLE AS aov
FROM (
    SELECT DISTINCT ON (order_id) order_id, payment_type AS primary_payment_type
    FROM raw_payments
    GROUP BY order_id, payment_type
    ORDER BY sum(payment_value) DESC, payment_type
) JOIN order_details USING (order_id)
WHERE sold AND units > 0
GROUP BY ALL
