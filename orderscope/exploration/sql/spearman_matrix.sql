-- For features that all have values in common.
-- uses: feature_values
WITH charted AS (FROM feature_values WHERE feature <> 'freight_to_gmv_ratio')
SELECT feature_x, feature_y, count(*) AS n, nullif(corr(rank_x, rank_y), 'NaN') AS rho
FROM (
    SELECT
        feature_x,
        feature_y,
        rank() OVER (pair ORDER BY x) - rank() OVER (pair ORDER BY x DESC) AS rank_x,
        rank() OVER (pair ORDER BY y) - rank() OVER (pair ORDER BY y DESC) AS rank_y
    FROM charted a(order_id, feature_x, x) JOIN charted b(order_id, feature_y, y) USING (order_id)
    WINDOW pair AS (PARTITION BY feature_x, feature_y)
)
GROUP BY ALL
