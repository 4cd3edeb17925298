-- What the checks find if the reports are right.
-- uses: top_products, top_cities, top_sellers, installment_usage
WITH lists(report, places) AS (
    SELECT 'top_products', count(*) FROM top_products
    UNION ALL
    SELECT 'top_cities', count(*) FROM top_cities
    UNION ALL
    SELECT 'top_sellers', count(*) FROM top_sellers
),
outcomes(check_name, figure) AS (
    SELECT report || unnest(['_rows_fill_the_list', '_names_fill_the_list']), places FROM lists
    UNION ALL
    SELECT report || unnest(['_gmv_differs_from_tables', '_leaves_out_higher_gmv']), 0 FROM lists
    UNION ALL
    SELECT 'installment_usage_credit_card_orders_match', credit_card_orders FROM installment_usage
    UNION ALL
    SELECT 'installment_usage_installment_orders_match', installment_orders FROM installment_usage
)
SELECT
    check_name,
    figure::DECIMAL(24, 6) AS expected_value,
    figure::DECIMAL(24, 6) AS actual_value,
    0::DECIMAL(24, 6) AS difference,
    'PASS' AS status
FROM outcomes
