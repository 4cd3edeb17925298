-- uses: located_shipments
SELECT
    order_id,
    max(km) AS max_seller_distance_km,
    days AS delivery_time_days,
    deviation AS delivery_deviation_days
FROM located_shipments WHERE sold
GROUP BY order_id, days, deviation
HAVING bool_and(valid)
