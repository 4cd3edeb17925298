-- uses: purchases
SELECT
    customer_unique_id,
    (1 + max(max(bought_on)) OVER () - max(bought_on))::INT AS recency_days,
    count(*) AS frequency,
    CAST(sum(gmv) AS DECIMAL(18, 2)) AS monetary
FROM (SELECT *, order_purchase_timestamp::DATE AS bought_on FROM purchases)
GROUP BY customer_unique_id
