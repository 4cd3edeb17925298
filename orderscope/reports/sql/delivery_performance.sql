-- uses: order_details
SELECT
    count(*) AS delivered_orders,
    count(days) AS orders_with_delivery_timestamp,
    round(CAST(100 * count(days) / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS delivery_timestamp_coverage,
    round(CAST(avg(days) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_delivery_days,
    round(CAST(median(days) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_delivery_days,
    round(CAST(quantile_cont(days, 0.9) AS DECIMAL(28, 9)), 2)::DOUBLE AS p90_delivery_days,
    count(deviation) AS orders_with_delivery_comparison,
    count(*) FILTER (deviation > 0) AS late_orders,
    round(CAST(100 * late_orders / nullif(count(deviation), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS late_delivery_rate,
    round(CAST(avg(deviation) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_delivery_deviation_days,
    round(CAST(avg(deviation) FILTER (deviation > 0) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_late_days
FROM order_details WHERE sold
