-- What the checks find if the reports are right.
-- uses: order_details
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['monthly_delivery_orders_match'], count(*), sum(1)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['state_delivery_orders_match'], count(*), sum(1) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['delivery_classification_reconciles'], count(days), count(days)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['monthly_delivery_date_coverage_matches', 'monthly_delivery_comparison_matches'],
        count(days), sum((days IS NOT NULL)::INT)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['state_delivery_date_coverage_matches', 'state_delivery_comparison_matches'],
        count(days), sum((days IS NOT NULL)::INT) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['freight_items_match_overall'], ifnull(sum(units), 0), sum(units)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['freight_product_gmv_matches_overall'], sum(gmv), sum(gmv)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['freight_value_matches_overall'], sum(freight), sum(freight)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['state_freight_items_match'], ifnull(sum(units), 0), sum(units) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['state_freight_gmv_matches'], sum(gmv), sum(gmv) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['state_freight_value_matches'], sum(freight), sum(freight) FILTER (has_customer)
    FROM order_details WHERE sold
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
