-- uses: order_details, sold_payments
WITH bad_cards AS (
    FROM sold_payments WHERE payment_type = 'credit_card' AND payment_installments <= 0
),
counted AS (
    SELECT
        count(*) FILTER (has_customer AND units IS NULL) AS delivered_orders_without_items,
        count(*) FILTER (has_customer AND records IS NULL) AS delivered_orders_without_payment,
        count(*) FILTER (has_customer AND customer_unique_id IS NULL)
            AS delivered_orders_without_customer_unique_id,
        count(*) - count(DISTINCT order_id) AS order_level_join_duplicates,
        count(*) - count(bought) AS missing_purchase_timestamp,
        count(*) - count(approved) AS missing_approval_timestamp,
        count(*) - count(shipped) AS missing_carrier_delivery_timestamp,
        count(*) - count(arrived) AS missing_customer_delivery_timestamp,
        count(*) - count(promised) AS missing_estimated_delivery_timestamp,
        count(*) FILTER (approved < bought) AS approval_before_purchase,
        count(*) FILTER (shipped < approved) AS carrier_before_approval,
        count(*) FILTER (arrived < shipped) AS customer_delivery_before_carrier,
        count(*) FILTER (arrived < bought) AS customer_delivery_before_purchase,
        count(*) FILTER (installments <= 0)
            AS credit_card_orders_excluded_from_installment_analysis,
        (SELECT count(*) FROM bad_cards) AS credit_card_nonpositive_installments
    FROM order_details o(order_id, customer, status, bought, approved, shipped, arrived, promised)
    WHERE sold
),
recorded(check_name, known_count, known_amount) AS (
    VALUES
        ('delivered_orders_without_payment', 1, NULL),
        ('missing_approval_timestamp', 14, NULL),
        ('missing_carrier_delivery_timestamp', 2, NULL),
        ('missing_customer_delivery_timestamp', 8, NULL),
        ('carrier_before_approval', 1350, NULL),
        ('customer_delivery_before_carrier', 23, NULL),
        ('credit_card_orders_excluded_from_installment_analysis', 2, NULL),
        ('credit_card_nonpositive_installments', 2, 188.63)
)
SELECT
    check_name,
    anomalies,
    CASE check_name WHEN 'credit_card_nonpositive_installments'
        THEN (SELECT CAST(ifnull(sum(payment_value), 0) AS DECIMAL(18, 2)) FROM bad_cards)
    END AS affected_payment_value,
    CASE
        WHEN anomalies = 0 THEN 'PASS'
        WHEN anomalies IS DISTINCT FROM known_count THEN 'FAIL'
        WHEN known_amount <> (SELECT sum(payment_value) FROM bad_cards) THEN 'FAIL'
        ELSE 'KNOWN_DATA_ISSUE'
    END AS status
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME check_name VALUE anomalies)
LEFT JOIN recorded USING (check_name)
