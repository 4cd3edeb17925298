-- uses: feature_values
WITH charted
    AS (FROM feature_values WHERE feature NOT IN ('items_count', 'avg_order_review_score')),
variants AS (
    SELECT feature, 'all' AS variant, value FROM charted
    UNION ALL
    SELECT feature, 'trimmed', value FROM charted
    WINDOW own AS (PARTITION BY feature)
    QUALIFY rank() OVER (own ORDER BY value) - 1 <= 0.99 * (count(*) OVER own - 1) AND (
        feature <> 'delivery_deviation_days'
        OR rank() OVER (own ORDER BY value DESC) - 1 <= 0.99 * (count(*) OVER own - 1)
    )
),
ranges AS (
    SELECT
        feature,
        variant,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM variants GROUP BY ALL
),
counts AS (
    SELECT feature, variant, least(59, floor(60 * (value - low) / (high - low))) AS bin, count(*) n
    FROM variants JOIN ranges USING (feature, variant) GROUP BY ALL
)
SELECT
    feature,
    variant,
    bin::INT AS bin,
    low + bin * (high - low) / 60 AS bin_low,
    low + (bin + 1) * (high - low) / 60 AS bin_high,
    ifnull(n, 0) AS orders
FROM (SELECT *, unnest(range(60)) AS bin FROM ranges) LEFT JOIN counts USING (feature, variant, bin)
