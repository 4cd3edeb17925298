-- uses: order_features, feature_values
SELECT
    feature,
    (row_number() OVER (PARTITION BY feature ORDER BY value DESC, order_id))::INT AS position,
    order_id, value, customer_state, product_gmv, freight_value, avg_order_review_score
FROM feature_values JOIN order_features USING (order_id)
WHERE feature <> 'avg_order_review_score'
QUALIFY position <= 10
