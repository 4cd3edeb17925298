-- Items of delivered orders, with their category, their seller's state and their order's score.
-- uses: order_details
SELECT
    i.*,
    o.month,
    o.score,
    o.days,
    o.deviation,
    p.product_id IS NOT NULL AS has_product,
    p.product_category_name,
    coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category,
    s.seller_id IS NOT NULL AS has_seller,
    s.seller_state
FROM raw_order_items i
JOIN order_details o ON o.order_id = i.order_id AND o.sold
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_categories t ON t.product_category_name = p.product_category_name
LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
