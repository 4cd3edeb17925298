SELECT *
FROM (SELECT order_id, order_status FROM raw_orders)
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS items_count,
        count(DISTINCT product_id) AS unique_products_count,
        count(DISTINCT seller_id) AS sellers_count,
        CAST(sum(price) AS DECIMAL(18, 2)) AS product_value,
        CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight_value
    FROM raw_order_items
    GROUP BY order_id
) AS items USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS payment_records_count,
        count(DISTINCT payment_type) AS payment_methods_count,
        CAST(sum(payment_value) AS DECIMAL(18, 2)) AS total_payment_value
    FROM raw_payments
    GROUP BY order_id
) AS paid USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS review_records_count, avg(review_score) AS avg_review_score
    FROM raw_reviews
    GROUP BY order_id
) AS reviewed USING (order_id)
