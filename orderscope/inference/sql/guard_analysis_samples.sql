-- uses: order_details, located_shipments, distance_delivery, single_card_orders
SELECT
    "sample",
    count(key) AS sample_rows,
    count(key) - count(DISTINCT key) AS duplicate_key_rows,
    count(key) FILTER (incomplete) AS incomplete_rows,
    duplicate_key_rows + incomplete_rows = 0 AS passed
FROM unnest([
    'orders', 'order_seller_pairs', 'delivery_review', 'distance_delivery', 'card_orders',
    'installment_orders'
]) names("sample")
LEFT JOIN (
    SELECT 'orders', [order_id], false FROM order_details WHERE has_customer
    UNION ALL
    SELECT 'order_seller_pairs', [order_id, seller_id], false FROM located_shipments WHERE sold
    UNION ALL
    SELECT 'delivery_review', [order_id], false
    FROM order_details WHERE days IS NOT NULL AND reviews > 0
    UNION ALL
    SELECT 'distance_delivery', [order_id], false FROM distance_delivery
    UNION ALL
    SELECT 'card_orders', [order_id], gmv IS NULL
    FROM order_details WHERE sold AND has_customer AND records = 1 AND installments > 0
    UNION ALL
    SELECT 'installment_orders', [order_id], gmv + installments IS NULL FROM single_card_orders
) members("sample", key, incomplete) USING ("sample")
GROUP BY "sample"
