-- uses: order_details
SELECT
    count(*) AS credit_card_orders,
    count(*) FILTER (installments > 1) AS installment_orders,
    round(CAST(100 * installment_orders / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS installment_order_share,
    round(CAST(avg(gmv) FILTER (installments = 1) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_product_value_non_installment_orders,
    round(CAST(avg(gmv) FILTER (installments > 1) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS avg_product_value_installment_orders
FROM order_details WHERE sold AND installments > 0 AND units > 0
