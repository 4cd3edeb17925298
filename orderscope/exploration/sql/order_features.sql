-- uses: purchases
SELECT
    order_id,
    customer_state,
    units AS items_count,
    gmv::DOUBLE AS product_gmv,
    freight::DOUBLE AS freight_value,
    score AS avg_order_review_score,
    days AS delivery_time_days,
    deviation AS delivery_deviation_days,
    freight_value / nullif(product_gmv, 0) AS freight_to_gmv_ratio
FROM purchases
