-- For samples that are not empty.
-- uses: hypothesis_samples
SELECT
    name AS sample,
    variable,
    count(*) AS sample_rows,
    count(*) FILTER (nth = 1) AS orders,
    count(*) FILTER (nth = 2) AS multi_row_orders,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max
FROM (
    SELECT name, nth, unnest(variables) AS variable, unnest([x, y]) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY name, order_id) AS nth FROM hypothesis_samples)
)
GROUP BY name, variable
