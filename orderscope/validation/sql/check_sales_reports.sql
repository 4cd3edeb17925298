-- What the checks find if the reports are right.
-- uses: order_details, sold_items, monthly_dynamics
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['monthly_total_orders_match_overall'],
        count(*), (SELECT sum(total_orders) FROM monthly_dynamics)
    FROM raw_orders
    UNION ALL
    SELECT ['monthly_delivered_orders_match_overall'],
        count(*), (SELECT sum(delivered_orders) FROM monthly_dynamics)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['monthly_canceled_orders_match_overall'],
        count(*), (SELECT sum(canceled_orders) FROM monthly_dynamics)
    FROM raw_orders WHERE order_status = 'canceled'
    UNION ALL
    SELECT ['monthly_items_sold_match_overall'],
        count(*), (SELECT sum(items_sold) FROM monthly_dynamics)
    FROM sold_items
    UNION ALL
    SELECT ['monthly_product_gmv_matches_overall'],
        sum(price), (SELECT sum(product_gmv) FROM monthly_dynamics)
    FROM sold_items
    UNION ALL
    SELECT ['monthly_payment_value_matches_overall'],
        sum(paid), (SELECT sum(total_payment_value) FROM monthly_dynamics)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['category_items_match_overall', 'product_items_match_overall'],
        count(*), sum(1) FILTER (has_product)
    FROM sold_items
    UNION ALL
    SELECT ['category_gmv_matches_overall', 'product_gmv_matches_overall'],
        sum(price), sum(price) FILTER (has_product)
    FROM sold_items
    UNION ALL
    SELECT [
        'products_mapped_to_multiple_categories',
        'category_review_coverage_exceeds_orders',
        'product_review_coverage_exceeds_orders'
    ], 0, 0
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
