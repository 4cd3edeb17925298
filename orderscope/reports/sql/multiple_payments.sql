-- uses: order_details
SELECT
    count(*) AS orders_with_payment,
    count(*) FILTER (records > 1) AS orders_with_multiple_payment_records,
    round(CAST(100 * avg((records > 1)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS multiple_payment_records_share,
    count(*) FILTER (methods > 1) AS orders_with_multiple_payment_methods,
    round(CAST(100 * avg((methods > 1)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS multiple_payment_methods_share,
    round(CAST(avg(records) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_payment_records_per_order,
    max(records) AS max_payment_records_per_order,
    max(methods) AS max_payment_methods_per_order
FROM order_details WHERE sold AND records > 0
