-- uses: located_shipments
SELECT
    count(*) AS all_order_seller_pairs,
    count(*) FILTER (valid) AS valid_geo_pairs,
    count(*) FILTER (NOT valid) AS excluded_pairs,
    100 * avg(valid::INT) AS pair_coverage_pct,
    count(DISTINCT order_id) AS orders_with_seller_pairs,
    count(DISTINCT order_id) FILTER (complete) AS orders_with_complete_geo,
    count(DISTINCT order_id) FILTER (NOT valid) AS excluded_orders,
    100 * orders_with_complete_geo / nullif(orders_with_seller_pairs, 0) AS order_coverage_pct
FROM (
    SELECT *, bool_and(valid) OVER (PARTITION BY order_id) AS complete
    FROM located_shipments WHERE sold
)
