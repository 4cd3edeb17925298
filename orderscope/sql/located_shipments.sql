-- Order and seller pairs with both parties' coordinates, their validity and their distance.
-- uses: order_details, collapse_geolocation
SELECT
    parcel.*,
    o.sold,
    o.days,
    o.deviation,
    s.seller_city,
    s.seller_state,
    o.customer_city,
    o.customer_state,
    dest.geolocation_lat AS customer_lat,
    dest.geolocation_lng AS customer_lng,
    origin.geolocation_lat AS seller_lat,
    origin.geolocation_lng AS seller_lng,
    dest.geolocation_zip_code_prefix || origin.geolocation_zip_code_prefix IS NOT NULL AS geocoded,
    (
        dest.geolocation_state = o.customer_state AND origin.geolocation_state = s.seller_state
        AND customer_lat BETWEEN -34 AND 6 AND customer_lng BETWEEN -74 AND -28
        AND seller_lat BETWEEN -34 AND 6 AND seller_lng BETWEEN -74 AND -28
    ) IS TRUE AS valid,
    2 * 6371 * asin(sqrt(
        sin(radians(seller_lat - customer_lat) / 2) ^ 2
        + cos(radians(customer_lat)) * cos(radians(seller_lat))
            * sin(radians(seller_lng - customer_lng) / 2) ^ 2
    )) AS km
FROM (
    SELECT
        order_id,
        seller_id,
        count(*) AS units,
        count(DISTINCT product_id) AS products,
        CAST(sum(price) AS DECIMAL(18, 2)) AS gmv,
        CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight
    FROM raw_order_items GROUP BY ALL
) parcel
JOIN order_details o ON o.order_id = parcel.order_id AND o.has_customer
JOIN raw_sellers s ON s.seller_id = parcel.seller_id
LEFT JOIN collapse_geolocation dest ON dest.geolocation_zip_code_prefix = customer_zip_code_prefix
LEFT JOIN collapse_geolocation origin ON origin.geolocation_zip_code_prefix = seller_zip_code_prefix
