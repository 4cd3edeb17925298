SELECT product_category_name, max(product_category_name_english) AS product_category_name_english
FROM (FROM raw_categories UNION ALL BY NAME SELECT product_category_name FROM raw_products)
WHERE product_category_name IS NOT NULL
GROUP BY ALL
