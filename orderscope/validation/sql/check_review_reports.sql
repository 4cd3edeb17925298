-- What the checks find if the reports are right.
-- uses: order_details
WITH scores AS (SELECT avg(review_score) AS score FROM raw_reviews GROUP BY order_id),
outcomes(check_names, expected, actual) AS (
    SELECT ['monthly_review_delivered_orders_match'], count(*), sum(1)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['monthly_reviewed_orders_match'], count(score), sum(if(reviews > 0, 1, 0))
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['monthly_positive_reviews_match'],
        count(*) FILTER (score >= 4), sum(if(score >= 4, 1, 0))
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['monthly_negative_reviews_match'],
        count(*) FILTER (score <= 2), sum(if(score <= 2, 1, 0))
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['satisfaction_group_orders_match'], count(*), sum(1)
    FROM order_details WHERE sold AND reviews > 0
    UNION ALL
    SELECT ['satisfaction_group_comments_match'], count(*) FILTER (commented), sum(commented::INT)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['delivery_review_groups_reconcile'], count(*), sum(1)
    FROM order_details WHERE days IS NOT NULL AND reviews > 0
    UNION ALL
    SELECT ['order_review_score_below_one'], 0, count(*)
    FROM scores WHERE score < 1
    UNION ALL
    SELECT ['order_review_score_above_five'], 0, count(*)
    FROM scores WHERE score > 5
    UNION ALL
    SELECT [
        'reviewed_orders_exceed_delivered_orders',
        'review_comments_exceed_reviewed_orders',
        'review_satisfaction_groups_do_not_reconcile',
        'null_delivery_review_group',
        'null_order_review_score'
    ], 0, 0
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
