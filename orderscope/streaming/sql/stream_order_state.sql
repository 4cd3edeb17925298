SELECT DISTINCT ON (order_id)
    order_id,
    order_status AS current_status,
    count(*) OVER (PARTITION BY order_id) AS updates,
    min(changed_at) OVER (PARTITION BY order_id) AS first_changed_at,
    changed_at AS last_changed_at,
    CASE order_status WHEN 'delivered'
        THEN order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
    END AS is_late
FROM (SELECT DISTINCT * FROM order_updates WHERE order_id || order_status IS NOT NULL)
ORDER BY changed_at DESC, update_id DESC
