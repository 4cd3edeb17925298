-- uses: order_details
SELECT
    order_id,
    customer_id,
    customer_unique_id,
    order_status,
    sold AS is_delivered,
    order_status = 'canceled' AS is_canceled,
    order_purchase_timestamp,
    order_purchase_timestamp::DATE AS order_purchase_date,
    month AS order_month,
    year(month)::INT AS order_year,
    month(month)::INT AS order_month_number,
    customer_city,
    customer_state,
    count(*) FILTER (sold) OVER (PARTITION BY customer_unique_id) AS customer_delivered_orders,
    customer_delivered_orders > 1 AS is_repeat_customer,
    ifnull(units, 0) AS items_count,
    ifnull(products, 0) AS unique_products_count,
    ifnull(sellers, 0) AS sellers_count,
    gmv AS product_value,
    freight AS freight_value,
    ifnull(records, 0) AS payment_records_count,
    paid AS total_payment_value,
    ifnull(reviews, 0) AS review_records_count,
    score AS avg_review_score,
    order_approved_at,
    order_delivered_carrier_date,
    order_delivered_customer_date,
    order_estimated_delivery_date,
    days AS delivery_time_days,
    deviation AS delivery_deviation_days,
    deviation > 0 AS is_late
FROM order_details WHERE has_customer
