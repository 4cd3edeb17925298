-- uses: sold_items
SELECT
    month,
    category,
    count(*) AS items_sold,
    CAST(sum(price) AS DECIMAL(18, 2)) AS product_gmv,
    CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight_value
FROM sold_items WHERE has_product
GROUP BY ALL
