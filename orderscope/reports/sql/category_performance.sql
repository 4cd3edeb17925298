-- uses: sold_items
SELECT
    category,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    count(DISTINCT product_id) AS sku_count,
    count(DISTINCT seller_id) AS active_sellers,
    CAST(sum(price) AS DECIMAL(18, 2)) AS product_gmv,
    round(CAST(100 * product_gmv / nullif(sum(sum(price)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS gmv_share,
    round(CAST(product_gmv / nullif(items_sold, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS aiv,
    round(CAST(items_sold / nullif(orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_category_items_per_order,
    count(score) FILTER (nth = 1) AS orders_with_review,
    round(CAST(100 * orders_with_review / nullif(orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS order_review_coverage,
    round(CAST(avg(score) FILTER (nth = 1) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_order_review_score,
    dense_rank() OVER (ORDER BY sum(price) DESC) AS gmv_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY category, order_id) AS nth
    FROM sold_items WHERE has_product
)
GROUP BY category
