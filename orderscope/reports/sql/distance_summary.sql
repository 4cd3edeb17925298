-- uses: located_shipments
SELECT
    count(km) AS pairs_with_distance,
    round(CAST(avg(km) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_distance_km,
    round(CAST(median(km) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_distance_km,
    round(CAST(quantile_cont(km, 0.9) AS DECIMAL(28, 9)), 2)::DOUBLE AS p90_distance_km,
    round(CAST(max(km) AS DECIMAL(28, 9)), 2)::DOUBLE AS max_distance_km
FROM located_shipments WHERE sold
