-- uses: located_shipments
SELECT
    order_id,
    count(*) AS seller_pairs_count,
    count(*) FILTER (valid) AS valid_geo_pairs_count,
    bool_and(valid) AS has_complete_geolocation,
    if(bool_and(valid), max(km), NULL) AS max_seller_distance_km,
    if(bool_and(valid), avg(km), NULL) AS avg_seller_distance_km
FROM located_shipments
GROUP BY order_id
