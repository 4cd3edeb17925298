-- Delivered orders that have a customer row.
-- uses: order_details
SELECT * FROM order_details WHERE sold AND has_customer
