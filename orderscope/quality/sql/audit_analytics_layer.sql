-- For tables that are not empty.
-- uses: raw_rows, complete_categories, collapse_geolocation, lookup_gaps
SELECT table_name || unnest(['_raw_rows', '_analytics_rows']) AS check_name, count(*) AS value
FROM raw_rows WHERE table_name NOT IN ('categories', 'geolocation', 'order_updates')
GROUP BY table_name
UNION ALL SELECT 'categories', count(*) FROM complete_categories
UNION ALL SELECT 'categories_without_translation', count(*) - count(product_category_name_english)
FROM complete_categories
UNION ALL SELECT 'products_with_missing_category', count(product_category_name)
FROM raw_products ANTI JOIN complete_categories USING (product_category_name)
UNION ALL SELECT
    unnest(['geolocation_rows', 'unique_zip_prefixes', 'duplicated_zip_prefixes']),
    unnest([count(*), count(DISTINCT zip), count(*) - count(DISTINCT zip)])
FROM collapse_geolocation g(zip)
UNION ALL SELECT 'customers_invalid', count(*) - count(customer_id || customer_unique_id)
FROM raw_customers
UNION ALL SELECT 'orders_invalid', count(*)
FROM raw_orders WHERE order_id || customer_id || order_status || order_purchase_timestamp IS NULL
UNION ALL SELECT 'order_items_invalid', count(*)
FROM raw_order_items WHERE order_id || order_item_id || product_id || seller_id IS NULL
UNION ALL SELECT 'unmatched_order_customers', count(*)
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL SELECT 'unmatched_order_items', count(*)
FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
UNION ALL SELECT 'unmatched_products', count(*)
FROM raw_order_items ANTI JOIN raw_products USING (product_id)
UNION ALL SELECT 'unmatched_sellers', count(*)
FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
UNION ALL SELECT 'customer_zip_prefixes_without_geolocation', count(*)
FROM lookup_gaps WHERE table_name = 'customers'
UNION ALL SELECT 'seller_zip_prefixes_without_geolocation', count(*)
FROM lookup_gaps WHERE table_name = 'sellers'
