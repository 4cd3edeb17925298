-- What the checks find if the marts are right.
-- uses: order_details, single_card_orders, dashboard_order_categories, dashboard_order_sellers
WITH outcomes(check_names, expected, actual) AS (
    SELECT ['dashboard_orders_row_count_matches'], count(*), count(*) FILTER (has_customer)
    FROM order_details
    UNION ALL
    SELECT ['dashboard_orders_order_id_unique'], count(*), count(DISTINCT order_id)
    FROM order_details WHERE has_customer
    UNION ALL
    SELECT ['dashboard_orders_delivered_count_matches'], count(*), count(*) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['dashboard_orders_canceled_count_matches'], count(*), count(*) FILTER (has_customer)
    FROM order_details WHERE order_status = 'canceled'
    UNION ALL
    SELECT ['dashboard_orders_items_sold_matches'],
        ifnull(sum(units), 0), sum(ifnull(units, 0)) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['dashboard_orders_product_gmv_matches'], sum(gmv), sum(gmv) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['dashboard_orders_payment_value_matches'], sum(paid), sum(paid) FILTER (has_customer)
    FROM order_details WHERE sold
    UNION ALL
    SELECT ['dashboard_categories_grain_unique'],
        count(*), count(DISTINCT (order_id, product_category_name))
    FROM dashboard_order_categories
    UNION ALL
    SELECT ['dashboard_categories_items_match'],
        count(*), (SELECT sum(items_count) FROM dashboard_order_categories)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_categories_product_value_matches'],
        sum(price), (SELECT sum(product_value) FROM dashboard_order_categories)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_categories_freight_matches'],
        sum(freight_value), (SELECT sum(freight_value) FROM dashboard_order_categories)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_sellers_grain_unique'], count(*), count(DISTINCT (order_id, seller_id))
    FROM dashboard_order_sellers
    UNION ALL
    SELECT ['dashboard_sellers_items_match'],
        count(*), (SELECT sum(items_count) FROM dashboard_order_sellers)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_sellers_product_value_matches'],
        sum(price), (SELECT sum(product_value) FROM dashboard_order_sellers)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_sellers_freight_matches'],
        sum(freight_value), (SELECT sum(freight_value) FROM dashboard_order_sellers)
    FROM raw_order_items
    UNION ALL
    SELECT ['dashboard_payments_record_count_matches', 'dashboard_payments_grain_unique'],
        count(*), count(*)
    FROM raw_payments
    UNION ALL
    SELECT ['dashboard_payments_value_matches'], sum(payment_value), sum(payment_value)
    FROM raw_payments
    UNION ALL
    SELECT ['dashboard_installments_order_count_matches'], count(*), count(*) FILTER (has_customer)
    FROM single_card_orders
    UNION ALL
    SELECT ['dashboard_installments_order_id_unique'], count(*), count(*)
    FROM single_card_orders WHERE has_customer
    UNION ALL
    SELECT ['dashboard_installments_gmv_matches'], sum(gmv), sum(gmv) FILTER (has_customer)
    FROM single_card_orders
    UNION ALL
    SELECT ['dashboard_order_geography_grain_unique'],
        count(DISTINCT order_id), count(DISTINCT order_id)
    FROM dashboard_order_sellers
    UNION ALL
    SELECT [
        'dashboard_order_geography_complete_flag_consistent',
        'seller_geo_flag_distance_consistent',
        'negative_distance'
    ], 0, 0
)
SELECT
    check_name,
    expected::DECIMAL(24, 6) AS expected_value,
    actual::DECIMAL(24, 6) AS actual_value,
    abs(expected - actual)::DECIMAL(24, 6) AS difference,
    if(expected = actual, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(check_names) AS check_name, expected, actual FROM outcomes)
