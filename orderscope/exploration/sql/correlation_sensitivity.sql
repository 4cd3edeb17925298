-- For samples that are not empty.
-- uses: geo_pairs, distance_delivery
WITH points(relationship, x, y) AS (
    SELECT 'distance_freight', distance_km, pair_freight_value FROM geo_pairs
    UNION ALL SELECT 'distance_delivery_time', max_seller_distance_km, delivery_time_days
    FROM distance_delivery
    UNION ALL SELECT 'distance_delivery_deviation', max_seller_distance_km, delivery_deviation_days
    FROM distance_delivery
),
variants AS (
    SELECT *, false AS trimmed FROM points
    UNION ALL
    SELECT *, true FROM points WINDOW own AS (PARTITION BY relationship)
    QUALIFY rank() OVER (own ORDER BY x) - 1 <= 0.99 * (count(*) OVER own - 1)
)
SELECT
    relationship,
    nullif(corr(rank_x, rank_y) FILTER (NOT trimmed), 'NaN') AS all_data,
    nullif(corr(rank_x, rank_y) FILTER (trimmed), 'NaN') AS without_top_1pct_distance
FROM (
    SELECT
        *,
        rank() OVER (own ORDER BY x) - rank() OVER (own ORDER BY x DESC) AS rank_x,
        rank() OVER (own ORDER BY y) - rank() OVER (own ORDER BY y DESC) AS rank_y
    FROM variants WHERE y IS NOT NULL WINDOW own AS (PARTITION BY relationship, trimmed)
)
GROUP BY relationship
