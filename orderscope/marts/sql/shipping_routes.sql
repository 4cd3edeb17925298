-- uses: dashboard_orders, dashboard_order_sellers
SELECT
    seller_state,
    shipment.customer_state,
    count(*) AS shipments,
    count(distance_km) AS located_shipments,
    avg(distance_km) AS avg_distance_km,
    CAST(sum(shipment.freight_value) AS DECIMAL(18, 2)) AS freight_value,
    count(*) FILTER (is_late) AS late_shipments
FROM dashboard_order_sellers AS shipment JOIN dashboard_orders USING (order_id)
WHERE is_delivered
GROUP BY ALL
