-- uses: timed_reviews
SELECT
    delivery_group,
    count(*) AS reviewed_orders,
    round(CAST(avg(deviation) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_delivery_deviation_days,
    round(CAST(avg(score) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_order_review_score,
    round(CAST(100 * avg((score >= 4)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS positive_review_rate,
    round(CAST(100 * avg((score <= 2)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS negative_review_rate
FROM timed_reviews
GROUP BY delivery_group
