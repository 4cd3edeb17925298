-- The key of every child row and of every parent row, for each link between two tables.
WITH children(child_table, child_key, value) AS (
    SELECT 'orders', 'customer_id', customer_id FROM raw_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM raw_order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM raw_order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM raw_order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'reviews', 'order_id', order_id FROM raw_reviews
    UNION ALL SELECT 'order_updates', 'customer_id', customer_id FROM order_updates
    UNION ALL SELECT 'order_updates', 'order_id', order_id FROM order_updates
),
parents(child_tables, child_key, value) AS (
    SELECT ['orders', 'order_updates'], 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT ['order_items'], 'product_id', product_id FROM raw_products
    UNION ALL SELECT ['order_items'], 'seller_id', seller_id FROM raw_sellers
    UNION ALL SELECT ['order_items', 'payments', 'reviews', 'order_updates'], 'order_id', order_id
    FROM raw_orders
)
SELECT *, true AS is_child FROM children
UNION ALL SELECT unnest(child_tables), child_key, value, false FROM parents
