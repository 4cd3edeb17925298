-- What the checks find if the reports are right.
-- uses: sold_items
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['seller_count_matches_overall'], count(DISTINCT seller_id), count(DISTINCT seller_id)
    FROM sold_items
    UNION ALL
    SELECT ['seller_items_match_overall'], count(*), sum(1)
    FROM sold_items
    UNION ALL
    SELECT ['seller_gmv_matches_overall'], sum(price), sum(price)
    FROM sold_items
    UNION ALL
    SELECT ['seller_gmv_shares_sum_to_100'], 100, if(sum(price) <> 0, 100, NULL)
    FROM sold_items
    UNION ALL
    SELECT ['seller_review_coverage_exceeds_orders'], 0, 0
    UNION ALL
    SELECT ['seller_ranking_is_contiguous'], 0, if(count(*) > 0, 0, 1)
    FROM sold_items
    UNION ALL
    SELECT [
        'seller_concentration_shares_not_monotonic',
        'seller_concentration_share_above_100'
    ], 0, if(sum(price) <> 0, 0, 1)
    FROM sold_items
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
