-- uses: raw_cells
SELECT * EXCLUDE (total_rows), 100 * row_count / total_rows::DOUBLE AS row_share
FROM (
    SELECT
        table_name,
        column_name,
        value,
        count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY table_name, column_name) AS total_rows
    FROM raw_cells
    WHERE table_name || '.' || column_name IN (
        'orders.order_id', 'orders.customer_id',
        'customers.customer_unique_id', 'customers.customer_zip_code_prefix',
        'order_items.order_id', 'order_items.product_id', 'order_items.seller_id',
        'products.product_category_name', 'sellers.seller_zip_code_prefix',
        'payments.order_id', 'reviews.order_id'
    )
    GROUP BY table_name, column_name, value
)
WHERE value IS NOT NULL AND row_count > 1 AND 100 * row_count >= total_rows
