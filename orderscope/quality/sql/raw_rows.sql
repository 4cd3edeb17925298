-- Every row of the nine raw tables and the order updates: its key parts and its content.
SELECT 'orders' AS table_name, [order_id] AS key, to_json(t) AS content FROM raw_orders t
UNION ALL SELECT 'customers', [customer_id], to_json(t) FROM raw_customers t
UNION ALL SELECT 'order_items', [order_id, order_item_id::TEXT], to_json(t) FROM raw_order_items t
UNION ALL SELECT 'products', [product_id], to_json(t) FROM raw_products t
UNION ALL SELECT 'sellers', [seller_id], to_json(t) FROM raw_sellers t
UNION ALL SELECT 'payments', [order_id, payment_sequential::TEXT], to_json(t) FROM raw_payments t
UNION ALL SELECT 'reviews', [review_id, order_id], to_json(t) FROM raw_reviews t
UNION ALL SELECT 'categories', [product_category_name], to_json(t) FROM raw_categories t
UNION ALL SELECT 'geolocation', NULL, to_json(t) FROM raw_geolocation t
UNION ALL SELECT 'order_updates', [update_id::TEXT], to_json(t) FROM order_updates t
