-- uses: order_details
SELECT
    month,
    count(*) AS delivered_orders,
    count(score) AS reviewed_orders,
    round(CAST(100 * count(score) / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS order_review_coverage,
    round(CAST(avg(score) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_order_review_score,
    round(CAST(100 * avg((score >= 4)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS positive_review_rate,
    round(CAST(100 * avg((score <= 2)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS negative_review_rate
FROM order_details WHERE sold
GROUP BY month
