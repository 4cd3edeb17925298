SELECT
    order_id,
    seller_id,
    deadline,
    (epoch_us(order_delivered_carrier_date) - epoch_us(deadline)) / 86400e6 AS handover_delay_days,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
        AS delivery_deviation_days,
    CASE
        WHEN handover_delay_days + delivery_deviation_days IS NULL THEN 'unknown'
        WHEN handover_delay_days > 0
            THEN if(delivery_deviation_days > 0, 'late_handover', 'recovered')
        ELSE if(delivery_deviation_days > 0, 'late_transport', 'on_time')
    END AS outcome
FROM (
    SELECT order_id, seller_id, min(shipping_limit_date) AS deadline
    FROM raw_order_items
    GROUP BY order_id, seller_id
)
JOIN raw_orders USING (order_id)
WHERE order_status = 'delivered'
