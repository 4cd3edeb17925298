-- uses: order_details, sold_items
WITH assortment AS (FROM sold_items WHERE has_product)
SELECT
    count(*) AS total_orders,
    count(*) FILTER (sold) AS delivered_orders,
    round(CAST(100 * delivered_orders / nullif(total_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS delivered_rate,
    count(*) FILTER (order_status = 'canceled') AS canceled_orders,
    round(CAST(100 * canceled_orders / nullif(total_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS cancellation_rate,
    count(DISTINCT customer_unique_id) AS total_customers,
    count(DISTINCT customer_unique_id) FILTER (bought > 0) AS delivered_customers,
    count(DISTINCT customer_unique_id) FILTER (bought > 1) AS repeat_customers,
    round(CAST(100 * repeat_customers / nullif(delivered_customers, 0)
        AS DECIMAL(28, 9)), 2)::DOUBLE AS repeat_customer_rate,
    round(CAST(delivered_orders / nullif(delivered_customers, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS purchase_frequency,
    sum(if(sold, units, NULL))::BIGINT AS items_sold,
    round(CAST(items_sold / nullif(delivered_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_items_per_order,
    (SELECT count(DISTINCT product_id) FROM assortment) AS sold_sku_count,
    (SELECT count(DISTINCT seller_id) FROM assortment) AS active_sellers,
    (SELECT count(DISTINCT product_category_name) FROM assortment) AS known_active_categories,
    CAST(sum(gmv) FILTER (sold) AS DECIMAL(18, 2)) AS product_gmv,
    CAST(sum(paid) FILTER (sold) AS DECIMAL(18, 2)) AS total_payment_value,
    round(CAST(product_gmv / nullif(delivered_orders, 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS aov,
    min(order_purchase_timestamp::DATE) AS first_order_date,
    max(order_purchase_timestamp::DATE) AS last_order_date
FROM (
    SELECT *, sum(sold::INT) OVER (PARTITION BY customer_unique_id) AS bought
    FROM order_details WHERE has_customer
)
