-- uses: dashboard_orders, dashboard_order_categories, dashboard_order_sellers
-- uses: dashboard_order_geography, dashboard_payments, dashboard_installment_orders
SELECT mart, row_count, order_count, CAST(amount AS DECIMAL(18, 2)) AS money_total
FROM (
    SELECT 'dashboard_orders', count(*), count(DISTINCT order_id), sum(product_value)
    FROM dashboard_orders
    UNION ALL
    SELECT 'dashboard_order_categories', count(*), count(DISTINCT order_id), sum(product_value)
    FROM dashboard_order_categories
    UNION ALL
    SELECT 'dashboard_order_sellers', count(*), count(DISTINCT order_id), sum(product_value)
    FROM dashboard_order_sellers
    UNION ALL
    SELECT 'dashboard_order_geography', count(*), count(DISTINCT order_id), NULL
    FROM dashboard_order_geography
    UNION ALL
    SELECT 'dashboard_payments', count(*), count(DISTINCT order_id), sum(payment_value)
    FROM dashboard_payments
    UNION ALL
    SELECT 'dashboard_installment_orders', count(*), count(DISTINCT order_id), sum(product_gmv)
    FROM dashboard_installment_orders
) marts(mart, row_count, order_count, amount)
