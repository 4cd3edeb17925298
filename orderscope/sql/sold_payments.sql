-- Payment records of delivered orders.
SELECT * FROM raw_payments
WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
