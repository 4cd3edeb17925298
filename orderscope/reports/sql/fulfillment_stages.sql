SELECT
    round(CAST(avg(approval) FILTER (approval >= 0) / 3600 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_approval_time_hours,
    round(CAST(median(approval) FILTER (approval >= 0) / 3600 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS median_approval_time_hours,
    round(CAST(avg(handling) FILTER (handling >= 0) / 86400 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_approved_to_carrier_days,
    round(CAST(median(handling) FILTER (handling >= 0) / 86400 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS median_approved_to_carrier_days,
    round(CAST(avg(transport) FILTER (transport >= 0) / 86400 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_carrier_to_customer_days,
    round(CAST(median(transport) FILTER (transport >= 0) / 86400 AS DECIMAL(28, 9)), 2)::DOUBLE
        AS median_carrier_to_customer_days
FROM (
    SELECT
        epoch(order_approved_at - order_purchase_timestamp) AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) AS transport
    FROM raw_orders WHERE order_status = 'delivered'
)
