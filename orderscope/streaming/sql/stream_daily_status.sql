SELECT
    changed_at::DATE AS change_date,
    ifnull(status, 'unknown') AS order_status,
    count(*) AS updates,
    count(*) - count(order_id || customer_id || status || bought || promised) AS incomplete_updates,
    count(*) FILTER (status = 'delivered' AND arrived::DATE > promised::DATE) AS late_deliveries
FROM (SELECT DISTINCT * FROM order_updates)
    u(id, changed_at, order_id, customer_id, status, bought, approved, shipped, arrived, promised)
GROUP BY ALL
