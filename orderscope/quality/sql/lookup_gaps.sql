SELECT *, count(*) AS affected_rows
FROM (
    SELECT 'products', 'product_category_name', product_category_name
    FROM raw_products ANTI JOIN raw_categories USING (product_category_name)
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', customer_zip_code_prefix
    FROM raw_customers ANTI JOIN raw_geolocation g(zip) ON zip = customer_zip_code_prefix
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix
    FROM raw_sellers ANTI JOIN raw_geolocation g(zip) ON zip = seller_zip_code_prefix
) gaps(table_name, column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
