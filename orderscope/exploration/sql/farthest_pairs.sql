-- uses: located_shipments
SELECT
    (row_number() OVER (ORDER BY km DESC, order_id, seller_id))::INT AS position,
    order_id, seller_id, customer_state, seller_state,
    customer_lat, customer_lng, seller_lat, seller_lng,
    km AS distance_km
FROM located_shipments WHERE sold AND valid
QUALIFY position <= 10
