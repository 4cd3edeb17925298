-- uses: sold_payments
SELECT
    payment_installments,
    count(*) AS credit_card_payment_records,
    round(CAST(100 * count(*) / nullif(sum(count(*)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS payment_record_share,
    CAST(sum(payment_value) AS DECIMAL(18, 2)) AS credit_card_payment_value,
    round(CAST(avg(payment_value) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_credit_card_payment_value
FROM sold_payments
WHERE payment_type = 'credit_card' AND payment_installments > 0
GROUP BY payment_installments
