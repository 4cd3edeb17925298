-- uses: purchases
SELECT
    month,
    count(*) AS monthly_active_buyers,
    count(*) FILTER (nth = 1) AS new_buyers,
    count(*) FILTER (nth > 1) AS returning_buyers,
    round(CAST(100 * new_buyers / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS new_buyer_share,
    round(CAST(100 * returning_buyers / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS returning_buyer_share
FROM (
    SELECT month, row_number() OVER (PARTITION BY customer_unique_id ORDER BY month) AS nth
    FROM purchases GROUP BY customer_unique_id, month
)
GROUP BY month
