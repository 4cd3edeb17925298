-- uses: located_shipments
SELECT
    order_id, seller_id, seller_city, seller_state, customer_city, customer_state,
    customer_lat, customer_lng, seller_lat, seller_lng,
    valid AS has_valid_geolocation,
    units AS items_count,
    products AS unique_products_count,
    gmv AS product_value,
    freight AS freight_value,
    if(valid, km, NULL) AS distance_km
FROM located_shipments
