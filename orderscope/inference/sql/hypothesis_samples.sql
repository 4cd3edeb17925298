-- The complete rows of the four samples, with the names of their two variables.
-- uses: order_details, geo_pairs, distance_delivery, single_card_orders
SELECT * FROM (
    SELECT 'delivery_review', ['delivery_deviation_days', 'avg_order_review_score'],
        order_id, deviation::DOUBLE, score
    FROM order_details
    UNION ALL SELECT 'geo_pairs', ['distance_km', 'pair_freight_value'],
        order_id, distance_km, pair_freight_value
    FROM geo_pairs
    UNION ALL SELECT 'distance_delivery', ['max_seller_distance_km', 'delivery_time_days'],
        order_id, max_seller_distance_km, delivery_time_days
    FROM distance_delivery
    UNION ALL SELECT 'installment_orders', ['installments', 'product_gmv'],
        order_id, installments, gmv
    FROM single_card_orders
) samples(name, variables, order_id, x, y)
WHERE x + y IS NOT NULL
