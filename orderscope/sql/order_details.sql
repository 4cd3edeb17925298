-- Every order with its customer, its delivery timing and the totals of its child rows.
SELECT
    o.*,
    c.* EXCLUDE (customer_id),
    c.customer_id IS NOT NULL AS has_customer,
    order_status = 'delivered' AS sold,
    date_trunc('month', order_purchase_timestamp)::DATE AS month,
    if(sold, epoch(order_delivered_customer_date - order_purchase_timestamp), NULL) AS seconds,
    seconds / 86400 AS days,
    if(sold, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE, NULL)::INT
        AS deviation,
    i.* EXCLUDE (order_id),
    p.* EXCLUDE (order_id),
    r.* EXCLUDE (order_id)
FROM raw_orders o
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS units,
        count(DISTINCT product_id) AS products,
        count(DISTINCT seller_id) AS sellers,
        CAST(sum(price) AS DECIMAL(18, 2)) AS gmv,
        CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight
    FROM raw_order_items GROUP BY ALL
) i ON i.order_id = o.order_id
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS records,
        count(DISTINCT payment_type) AS methods,
        CAST(sum(payment_value) AS DECIMAL(18, 2)) AS paid,
        max(payment_installments) FILTER (payment_type = 'credit_card') AS installments
    FROM raw_payments GROUP BY ALL
) p ON p.order_id = o.order_id
LEFT JOIN (
    SELECT
        order_id,
        count(*) AS reviews,
        avg(review_score) AS score,
        count(*) FILTER (replace(review_comment_message, ' ', '') <> '') > 0 AS commented
    FROM raw_reviews GROUP BY ALL
) r ON r.order_id = o.order_id
