-- For tables that are not empty.
SELECT
    table_name,
    key_column,
    count(*) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    max(copies) AS max_rows_per_key
FROM (
    SELECT 'customers', 'customer_unique_id', count(*)
    FROM raw_customers GROUP BY customer_unique_id
    UNION ALL SELECT 'order_items', 'order_id', count(*) FROM raw_order_items GROUP BY order_id
    UNION ALL SELECT 'payments', 'order_id', count(*) FROM raw_payments GROUP BY order_id
    UNION ALL SELECT 'reviews', 'order_id', count(*) FROM raw_reviews GROUP BY order_id
    UNION ALL SELECT 'reviews', 'review_id', count(*) FROM raw_reviews GROUP BY review_id
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*)
    FROM raw_geolocation GROUP BY geolocation_zip_code_prefix
) per_key(table_name, key_column, copies)
GROUP BY ALL
