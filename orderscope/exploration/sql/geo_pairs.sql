-- uses: located_shipments
SELECT
    order_id, seller_id, customer_state, seller_state,
    freight::DOUBLE AS pair_freight_value,
    km AS distance_km
FROM located_shipments WHERE sold AND valid
