-- uses: sold_items
SELECT
    count(*) AS active_sellers,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS total_product_gmv,
    round(CAST(median(gmv::DOUBLE) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_seller_gmv,
    round(CAST(avg(gmv) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_seller_gmv,
    round(CAST(100 * list_sum(max(gmv, 10)) / nullif(sum(gmv), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS top_10_sellers_gmv_share,
    round(CAST(100 * list_sum(max(gmv, 50)) / nullif(sum(gmv), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS top_50_sellers_gmv_share,
    round(CAST(100 * list_sum(max(gmv, 100)) / nullif(sum(gmv), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS top_100_sellers_gmv_share
FROM (SELECT sum(price) AS gmv FROM sold_items GROUP BY seller_id)
