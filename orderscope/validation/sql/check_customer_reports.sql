-- What the checks find if the reports are right.
-- uses: order_details, buyer_rfm
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['frequency_customers_match'], count(*), sum(1)
    FROM buyer_rfm
    UNION ALL
    SELECT ['customer_count_matches_overall', 'rfm_customer_count_matches'], count(*), count(*)
    FROM buyer_rfm
    UNION ALL
    SELECT ['frequency_repeat_customers_match'],
        count(*) FILTER (frequency > 1), sum((frequency > 1)::INT)
    FROM buyer_rfm
    UNION ALL
    SELECT [
        'customer_order_counts_match_delivered_orders',
        'customer_orders_match_overall',
        'rfm_frequency_matches_delivered_orders'
    ], count(*), sum(1) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['customer_items_match_overall'],
        ifnull(sum(units), 0), sum(units) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['customer_gmv_matches_overall', 'rfm_monetary_matches_product_gmv'],
        sum(gmv), sum(gmv) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['customer_payment_value_matches_overall'], sum(paid), sum(paid) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['each_customer_is_new_exactly_once', 'cohort_customers_match_delivered_customers'],
        0, sum(0)
    FROM buyer_rfm
    UNION ALL
    SELECT [
        'monthly_active_equals_new_plus_returning',
        'cohort_month_zero_equals_cohort_size',
        'cohort_active_customers_exceed_size',
        'negative_cohort_month_number',
        'rfm_recency_less_than_one',
        'rfm_frequency_less_than_one'
    ], 0, 0
    UNION ALL
    SELECT ['rfm_null_monetary'], 0, count(*) - count(monetary)
    FROM buyer_rfm
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
