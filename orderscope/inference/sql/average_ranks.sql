-- uses: order_details
SELECT
    *,
    (average_rank - avg(average_rank) OVER ()) / nullif(stddev_pop(average_rank) OVER (), 0)
        AS standardized_rank
FROM (
    SELECT
        order_id,
        gmv AS product_gmv,
        (rank() OVER (ORDER BY gmv) + count(*) OVER (ORDER BY gmv)) / 2 AS average_rank
    FROM order_details WHERE sold AND units > 0
)
