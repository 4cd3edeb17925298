-- uses: purchases, dashboard_order_categories
SELECT
    month AS order_month,
    customer_state,
    category_name,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_unique_id) AS buyers,
    sum(items_count)::BIGINT AS items_sold,
    CAST(sum(product_value) AS DECIMAL(18, 2)) AS product_value,
    count(DISTINCT order_id) FILTER (deviation > 0) AS late_orders,
    avg(score) FILTER (nth = 1) AS avg_review_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, category_name) AS nth
    FROM dashboard_order_categories JOIN purchases USING (order_id)
)
GROUP BY ALL
