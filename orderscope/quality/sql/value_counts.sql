-- uses: order_details
SELECT *, count(*) AS frequency
FROM (
    SELECT 'order_status' AS subject, order_status AS value FROM raw_orders
    UNION ALL SELECT 'payment_type', payment_type FROM raw_payments
    UNION ALL SELECT 'review_score', review_score::TEXT FROM raw_reviews
    UNION ALL SELECT 'items_count', units::TEXT FROM order_details WHERE sold
)
WHERE value IS NOT NULL
GROUP BY ALL
