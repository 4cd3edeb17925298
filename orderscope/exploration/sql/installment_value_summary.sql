-- uses: single_card_orders
SELECT installments, count(*) AS orders, median(gmv::DOUBLE) AS median_product_gmv
FROM single_card_orders WHERE has_customer
GROUP BY installments
