-- uses: purchases
SELECT
    ['1 order', '2 orders', '3 orders', '4+ orders'][least(bought, 4)] AS order_frequency,
    count(*) AS customers,
    round(CAST(100 * customers / nullif(sum(count(*)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS customer_share
FROM (SELECT count(*) AS bought FROM purchases GROUP BY customer_unique_id)
GROUP BY order_frequency
