-- uses: merge_order_updates
WITH touched AS (
    SELECT unnest([new.order_purchase_timestamp, old.order_purchase_timestamp]) AS bought
    FROM merge_order_updates new LEFT JOIN raw_orders old USING (order_id)
    WHERE last_update_id IS NOT NULL
),
months AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        count(*) AS total_orders,
        count(*) FILTER (order_status = 'delivered') AS delivered_orders,
        count(*) FILTER (order_status = 'canceled') AS canceled_orders,
        count(*) FILTER (
            order_status = 'delivered'
            AND order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE
        ) AS late_orders,
        CAST(ifnull(sum(gmv) FILTER (order_status = 'delivered'), 0) AS DECIMAL(18, 2))
            AS product_gmv
    FROM merge_order_updates
    LEFT JOIN (SELECT order_id, sum(price) AS gmv FROM raw_order_items GROUP BY 1) USING (order_id)
    GROUP BY month
)
SELECT *, month IN (SELECT date_trunc('month', bought) FROM touched) IS TRUE AS refreshed
FROM months
