WITH states AS (
    SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from FROM raw_orders
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at), update_id, changed_at
    FROM order_updates SEMI JOIN raw_customers USING (customer_id)
    WHERE order_id || order_status || order_purchase_timestamp || order_estimated_delivery_date
        IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
),
versions AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, json_array(*COLUMNS(* EXCLUDE (update_id, valid_from))) AS content FROM states)
    QUALIFY content
        IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    order_id,
    (row_number() OVER in_time)::INTEGER AS version_number,
    * EXCLUDE (order_id),
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
