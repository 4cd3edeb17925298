SELECT
    zip AS geolocation_zip_code_prefix,
    median(lat) AS geolocation_lat,
    median(lng) AS geolocation_lng,
    first(city ORDER BY votes DESC, city NULLS LAST, state NULLS LAST) AS geolocation_city,
    first(state ORDER BY votes DESC, city NULLS LAST, state NULLS LAST) AS geolocation_state
FROM (
    SELECT *, count(*) OVER (PARTITION BY zip, city, state) AS votes
    FROM (SELECT DISTINCT * FROM raw_geolocation) points(zip, lat, lng, city, state)
)
GROUP BY zip
