-- uses: order_details
SELECT
    count(*) AS delivered_orders,
    count(DISTINCT customer_unique_id) AS delivered_customers,
    count(customer_unique_id) FILTER (nth = 2) AS repeat_customers,
    ifnull(sum(units), 0)::BIGINT AS items_sold,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS product_gmv,
    CAST(sum(paid) AS DECIMAL(18, 2)) AS total_payment_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id) AS nth
    FROM order_details WHERE sold
)
