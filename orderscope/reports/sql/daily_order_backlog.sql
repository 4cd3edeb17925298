WITH days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT order_purchase_timestamp::DATE AS bought FROM raw_orders)
),
waiting AS (
    SELECT
        day,
        CASE
            WHEN order_delivered_carrier_date::DATE <= day THEN 'in_transit'
            WHEN order_approved_at::DATE <= day THEN 'awaiting_carrier'
            ELSE 'awaiting_approval'
        END AS stage,
        order_id,
        order_estimated_delivery_date::DATE < day AS overdue,
        amount
    FROM raw_orders
    LEFT JOIN (SELECT order_id, sum(price) AS amount FROM raw_order_items GROUP BY order_id)
        USING (order_id)
    JOIN days ON order_purchase_timestamp::DATE <= day
    WHERE coalesce(order_delivered_customer_date::DATE > day, order_status <> 'delivered')
        AND order_status NOT IN ('canceled', 'unavailable')
)
SELECT
    day,
    stage,
    count(order_id) AS open_orders,
    count(order_id) FILTER (overdue) AS overdue_orders,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS product_value
FROM (
    SELECT day, unnest(['awaiting_approval', 'awaiting_carrier', 'in_transit']) AS stage FROM days
)
LEFT JOIN waiting USING (day, stage)
GROUP BY day, stage
