-- uses: sold_items
SELECT
    seller_id,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_sold,
    CAST(sum(price) AS DECIMAL(18, 2)) AS product_gmv,
    dense_rank() OVER (ORDER BY sum(price) DESC) AS gmv_rank,
    median(days) FILTER (nth = 1) AS median_delivery_days,
    100 * avg((deviation > 0)::INT) FILTER (nth = 1) AS late_delivery_rate,
    avg(score) FILTER (nth = 1) AS avg_order_review_score
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS nth FROM sold_items)
GROUP BY seller_id
