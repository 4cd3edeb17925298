-- uses: located_shipments
SELECT
    count(*) AS delivered_order_seller_pairs,
    count(*) FILTER (geocoded) AS pairs_with_geolocation,
    round(CAST(100 * avg(geocoded::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS geolocation_coverage
FROM located_shipments WHERE sold
