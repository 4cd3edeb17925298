-- uses: purchases
SELECT
    count(*) AS customers,
    median(bought)::DOUBLE AS median_orders_per_customer,
    round(CAST(avg(units) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_items_per_customer,
    round(CAST(avg(gmv) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_customer_gmv,
    round(CAST(median(gmv::DOUBLE) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_customer_gmv,
    round(CAST(avg(paid) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_customer_payment_value
FROM (
    SELECT count(*) AS bought, sum(units) AS units, sum(gmv) AS gmv, sum(paid) AS paid
    FROM purchases GROUP BY customer_unique_id
)
