SELECT
    *,
    count(*) OVER (PARTITION BY order_id) AS payment_records_count,
    payment_records_count = 1 AS is_single_payment_order,
    payment_type = 'credit_card' AND payment_installments > 0 AS has_valid_installments,
    payment_type = 'credit_card' AND NOT has_valid_installments AS has_invalid_installments
FROM raw_payments
