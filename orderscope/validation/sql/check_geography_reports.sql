-- What the checks find if the reports are right.
-- uses: order_details, sold_items, located_shipments
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['customer_state_orders_match_overall', 'customer_city_orders_match_overall'],
        count(*), sum(1) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['customer_state_items_match_overall', 'customer_city_items_match_overall'],
        ifnull(sum(units), 0), sum(units) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['customer_state_gmv_matches_overall', 'customer_city_gmv_matches_overall'],
        sum(gmv), sum(gmv) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['seller_state_items_match_overall'], count(*), sum(1) FILTER (has_seller)
    FROM sold_items
    UNION ALL
    SELECT ['seller_state_gmv_matches_overall'], sum(price), sum(price) FILTER (has_seller)
    FROM sold_items
    UNION ALL
    SELECT ['geolocation_pairs_match_distance_pairs'], count(*), count(km)
    FROM located_shipments WHERE sold AND geocoded
    UNION ALL
    SELECT ['null_distance_after_geo_join'], 0, count(*) - count(km)
    FROM located_shipments WHERE sold AND geocoded
    UNION ALL
    SELECT [
        'delivered_orders_without_customer_state',
        'delivered_orders_without_customer_city',
        'delivered_items_without_seller_state',
        'negative_customer_seller_distance',
        'distance_exceeds_half_earth_circumference'
    ], 0, 0
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
