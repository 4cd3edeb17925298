-- uses: sold_items
SELECT
    seller_state AS state,
    count(DISTINCT seller_id) AS sellers,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    count(DISTINCT product_id) AS sku_count,
    CAST(sum(price) AS DECIMAL(18, 2)) AS product_gmv,
    round(CAST(100 * product_gmv / nullif(sum(sum(price)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS gmv_share,
    round(CAST(product_gmv / nullif(items_sold, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS aiv,
    round(CAST(product_gmv / nullif(sellers, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_gmv_per_seller
FROM sold_items WHERE has_seller
GROUP BY state
