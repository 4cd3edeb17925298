SELECT
    unnest(['geolocation_city', 'geolocation_state']) AS column_name,
    count(*) AS total_keys,
    unnest([count(*) FILTER (cities > 1), count(*) FILTER (states > 1)]) AS violating_keys
FROM (
    SELECT count(DISTINCT geolocation_city) AS cities, count(DISTINCT geolocation_state) AS states
    FROM raw_geolocation GROUP BY geolocation_zip_code_prefix
)
