-- One row per order and numeric feature that has a value.
-- uses: order_features
UNPIVOT (SELECT order_id, COLUMNS(* EXCLUDE (order_id, customer_state))::DOUBLE FROM order_features)
ON COLUMNS(* EXCLUDE order_id) INTO NAME feature VALUE value
