-- uses: located_shipments
SELECT
    'distance_km' AS feature,
    count(km) AS n,
    avg(km) AS mean,
    stddev_samp(km) AS std,
    min(km) AS min,
    quantile_cont(km, 0.25) AS p25,
    quantile_cont(km, 0.5) AS p50,
    quantile_cont(km, 0.75) AS p75,
    quantile_cont(km, 0.9) AS p90,
    quantile_cont(km, 0.95) AS p95,
    quantile_cont(km, 0.99) AS p99,
    max(km) AS max,
    CASE WHEN n < 3 THEN NULL WHEN min = max THEN 0 ELSE skewness(km) END AS skewness
FROM located_shipments WHERE sold AND valid
