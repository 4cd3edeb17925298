-- uses: sold_payments
SELECT
    payment_type,
    used AS orders_using_method,
    round(CAST(100 * used / nullif((SELECT count(DISTINCT order_id) FROM sold_payments), 0)
        AS DECIMAL(28, 9)), 2)::DOUBLE AS order_usage_share,
    CAST(amount AS DECIMAL(18, 2)) AS payment_value,
    round(CAST(100 * amount / nullif(sum(amount) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS payment_value_share,
    round(CAST(amount / nullif(used, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_method_value_per_order_using_method
FROM (
    SELECT payment_type, count(DISTINCT order_id) AS used, sum(payment_value) AS amount
    FROM sold_payments GROUP BY ALL
)
