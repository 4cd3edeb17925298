-- uses: order_details
SELECT
    count(units) AS orders_with_items,
    sum(units)::BIGINT AS items_sold,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS product_gmv,
    CAST(sum(freight) AS DECIMAL(18, 2)) AS total_freight_value,
    round(CAST(avg(freight) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_freight_value_per_order,
    round(CAST(median(freight::DOUBLE) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS median_freight_value_per_order,
    round(CAST(sum(freight) / nullif(sum(units), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_freight_value_per_item,
    round(CAST(100 * sum(freight) / nullif(sum(gmv), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS freight_to_product_gmv_pct
FROM order_details WHERE sold
