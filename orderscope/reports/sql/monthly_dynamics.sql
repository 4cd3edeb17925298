-- uses: order_details
WITH known AS (FROM order_details WHERE has_customer),
months AS (
    SELECT
        month,
        count(order_id) AS total_orders,
        count(*) FILTER (sold) AS delivered_orders,
        round(CAST(100 * delivered_orders / nullif(total_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
            AS delivered_rate,
        count(*) FILTER (order_status = 'canceled') AS canceled_orders,
        round(CAST(100 * canceled_orders / nullif(total_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
            AS cancellation_rate,
        count(DISTINCT customer_unique_id) FILTER (sold) AS monthly_active_buyers,
        coalesce(sum(units) FILTER (sold), 0)::BIGINT AS items_sold,
        round(CAST(items_sold / nullif(delivered_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
            AS avg_items_per_order,
        CAST(coalesce(sum(gmv) FILTER (sold), 0) AS DECIMAL(18, 2)) AS product_gmv,
        CAST(coalesce(sum(paid) FILTER (sold), 0) AS DECIMAL(18, 2)) AS total_payment_value,
        round(CAST(product_gmv / nullif(delivered_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS aov
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM known
    ) LEFT JOIN known USING (month)
    GROUP BY month
)
SELECT
    m.*,
    round(CAST(100 * (m.delivered_orders - b.delivered_orders) / nullif(b.delivered_orders, 0)
        AS DECIMAL(28, 9)), 2)::DOUBLE AS delivered_orders_mom_growth,
    round(CAST(100 * (m.product_gmv - b.product_gmv) / nullif(b.product_gmv, 0)
        AS DECIMAL(28, 9)), 2)::DOUBLE AS gmv_mom_growth,
    round(CAST(100 * m.monthly_active_buyers / nullif(b.monthly_active_buyers, 0) - 100
        AS DECIMAL(28, 9)), 2)::DOUBLE AS buyers_mom_growth
FROM months m LEFT JOIN months b ON b.month + INTERVAL 1 MONTH = m.month
