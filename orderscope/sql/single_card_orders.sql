-- Delivered orders with items whose only payment is a card record with valid installments.
-- uses: order_details
SELECT * FROM order_details WHERE sold AND units > 0 AND records = 1 AND installments > 0
