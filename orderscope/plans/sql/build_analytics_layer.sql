-- For raw tables with sound keys and required columns, so that only links and geocodes can fail.
-- uses: complete_categories, collapse_geolocation
SELECT *, sum(violating_rows) OVER () = 0 AS published
FROM (
    SELECT 'customers', count(*), count(*), 0 FROM raw_customers
    UNION ALL SELECT 'products', count(*), count(*), 0 FROM raw_products
    UNION ALL SELECT 'sellers', count(*), count(*), 0 FROM raw_sellers
    UNION ALL SELECT 'orders', count(*), count(*), count(*) - count(c.customer_id)
    FROM raw_orders LEFT JOIN raw_customers c USING (customer_id)
    UNION ALL SELECT 'payments', count(*), count(*), count(*) - count(o.order_id)
    FROM raw_payments LEFT JOIN raw_orders o USING (order_id)
    UNION ALL SELECT 'reviews', count(*), count(*), count(*) - count(o.order_id)
    FROM raw_reviews LEFT JOIN raw_orders o USING (order_id)
    UNION ALL SELECT 'order_items', count(*), count(*),
        count(*) - count(o.order_id || p.product_id || s.seller_id)
    FROM raw_order_items
    LEFT JOIN raw_orders o USING (order_id)
    LEFT JOIN raw_products p USING (product_id)
    LEFT JOIN raw_sellers s USING (seller_id)
    UNION ALL SELECT 'categories', (SELECT count(*) FROM raw_categories), count(*), 0
    FROM complete_categories
    UNION ALL SELECT 'geolocation', (SELECT count(*) FROM raw_geolocation), count(*),
        count(*) - count(zip || lat || lng || city || state)
    FROM collapse_geolocation g(zip, lat, lng, city, state)
) tables(table_name, raw_rows, analytics_rows, violating_rows)
