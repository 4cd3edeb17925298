-- uses: purchases
SELECT
    order_id,
    gmv::DOUBLE AS product_gmv,
    if(cents < low, 'low', 'high') AS side,
    low / 100 AS lower_fence,
    high / 100 AS upper_fence
FROM (
    SELECT
        *,
        quantile_cont(cents, 0.25) OVER () AS q1,
        quantile_cont(cents, 0.75) OVER () AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT order_id, gmv, (gmv * 100)::DOUBLE AS cents FROM purchases)
)
WHERE cents NOT BETWEEN low AND high
