-- uses: feature_values
SELECT
    feature,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.9) AS p90,
    quantile_cont(value, 0.95) AS p95,
    quantile_cont(value, 0.99) AS p99,
    max(value) AS max,
    CASE WHEN n < 3 THEN NULL WHEN min = max THEN 0 ELSE skewness(value) END AS skewness,
    count(*) FILTER (smaller > 0.99 * (size - 1)) AS above_p99
FROM unnest(['items_count', 'product_gmv', 'freight_value', 'freight_to_gmv_ratio']) names(feature)
LEFT JOIN (
    SELECT *, rank() OVER (own ORDER BY value) - 1 AS smaller, count(*) OVER own AS size
    FROM feature_values WINDOW own AS (PARTITION BY feature)
) USING (feature)
GROUP BY feature
