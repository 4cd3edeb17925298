-- What the checks find if the reports are right.
-- uses: order_details, sold_payments
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['payment_method_value_matches_overall'], sum(payment_value), sum(payment_value)
    FROM sold_payments
    UNION ALL
    SELECT ['payment_method_value_shares_sum_to_100'], 100, if(sum(payment_value) <> 0, 100, NULL)
    FROM sold_payments
    UNION ALL
    SELECT ['credit_card_installment_records_reconcile'], count(*), count(*)
    FROM sold_payments WHERE payment_type = 'credit_card'
    UNION ALL
    SELECT ['installment_groups_orders_match'], count(*), sum(1)
    FROM order_details WHERE sold AND installments > 0
    UNION ALL
    SELECT ['installment_groups_gmv_matches'], sum(gmv), sum(gmv)
    FROM order_details WHERE sold AND installments > 0
    UNION ALL
    SELECT ['payment_record_buckets_reconcile', 'payment_method_buckets_reconcile'],
        count(records), count(records)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['primary_method_orders_match_payment_orders'], count(*), sum(1)
    FROM order_details WHERE sold AND records > 0 AND units > 0
    UNION ALL
    SELECT ['primary_method_gmv_matches_eligible_gmv'], sum(gmv), sum(gmv)
    FROM order_details WHERE sold AND records > 0
    UNION ALL
    SELECT [
        'payment_methods_exceed_payment_records',
        'multiple_method_orders_without_multiple_records'
    ], 0, 0
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
