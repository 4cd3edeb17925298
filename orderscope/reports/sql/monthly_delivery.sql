-- uses: order_details
SELECT
    month,
    count(*) AS delivered_orders,
    round(CAST(avg(days) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_delivery_days,
    round(CAST(median(days) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_delivery_days,
    round(CAST(quantile_cont(days, 0.9) AS DECIMAL(28, 9)), 2)::DOUBLE AS p90_delivery_days,
    count(*) FILTER (deviation > 0) AS late_orders,
    round(CAST(100 * late_orders / nullif(count(deviation), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS late_delivery_rate,
    round(CAST(avg(deviation) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_delivery_deviation_days
FROM order_details WHERE sold
GROUP BY month
