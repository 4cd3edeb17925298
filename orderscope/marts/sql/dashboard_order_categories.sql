SELECT
    order_id,
    ifnull(original, 'unknown') AS product_category_name,
    coalesce(english, original, 'Unknown') AS category_name,
    count(*) AS items_count,
    count(DISTINCT product_id) AS unique_products_count,
    count(DISTINCT seller_id) AS sellers_count,
    CAST(sum(price) AS DECIMAL(18, 2)) AS product_value,
    CAST(sum(freight_value) AS DECIMAL(18, 2)) AS freight_value
FROM raw_order_items
JOIN raw_products p(product_id, original) USING (product_id)
LEFT JOIN raw_categories t(original, english) USING (original)
GROUP BY ALL
