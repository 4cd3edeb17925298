-- uses: purchases
SELECT
    customer_state AS state,
    count(DISTINCT customer_unique_id) AS customers,
    count(*) AS orders,
    sum(units)::BIGINT AS items_sold,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS product_gmv,
    round(CAST(100 * product_gmv / nullif(sum(sum(gmv)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS gmv_share,
    round(CAST(product_gmv / nullif(orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS aov,
    round(CAST(orders / nullif(customers, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS orders_per_customer,
    round(CAST(items_sold / nullif(orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_items_per_order
FROM purchases
GROUP BY state
