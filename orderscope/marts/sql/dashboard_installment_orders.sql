-- uses: single_card_orders
SELECT
    order_id,
    order_purchase_timestamp::DATE AS order_purchase_date,
    month AS order_month,
    customer_unique_id,
    customer_state,
    installments,
    paid::DECIMAL(10, 2) AS payment_value,
    gmv AS product_gmv
FROM single_card_orders WHERE has_customer
