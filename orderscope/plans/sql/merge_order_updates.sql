SELECT DISTINCT ON (order_id) *
FROM (
    SELECT *, NULL::BIGINT AS last_update_id, NULL::TIMESTAMP AS last_changed_at FROM raw_orders
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at), update_id, changed_at
    FROM order_updates SEMI JOIN raw_customers USING (customer_id)
    WHERE order_id || order_status || order_purchase_timestamp || order_estimated_delivery_date
        IS NOT NULL
)
ORDER BY last_changed_at DESC NULLS LAST, last_update_id DESC
