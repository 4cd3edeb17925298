-- uses: purchases
WITH scored AS (FROM purchases WHERE score IN (1, 2, 3, 4, 5) AND days IS NOT NULL),
points(chart, group_value, unit, x) AS (
    SELECT 'gmv', 0, 100, (gmv * 100)::DOUBLE FROM purchases WHERE units > 0
    UNION ALL SELECT 'gmv_by_installments', installments, 100, gmv * 100
    FROM purchases WHERE units > 0 AND records = 1 AND installments BETWEEN 1 AND 10
    UNION ALL SELECT 'delivery_time_by_score', score::INT, 86400, seconds FROM scored
    UNION ALL SELECT 'deviation_by_score', score::INT, 1, deviation FROM scored
),
boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS low, quantile_cont(x, 0.75) OVER box AS high
    FROM points WINDOW box AS (PARTITION BY chart, group_value)
)
SELECT
    chart,
    group_value,
    count(*) AS n,
    low / unit AS q1,
    median(x) / unit AS median,
    high / unit AS q3,
    least(low, min(x) FILTER (x >= 2.5 * low - 1.5 * high)) / unit AS whisker_low,
    greatest(high, max(x) FILTER (x <= 2.5 * high - 1.5 * low)) / unit AS whisker_high,
    count(*) FILTER (abs(x - (low + high) / 2) > 2 * (high - low)) AS outliers
FROM boxed
GROUP BY chart, group_value, unit, low, high
