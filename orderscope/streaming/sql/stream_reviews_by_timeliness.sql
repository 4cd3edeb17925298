-- uses: timed_reviews
SELECT
    month,
    delivery_group,
    count(*) AS reviewed_orders,
    count(*) FILTER (score <= 2) AS negative_review_orders,
    avg(score) AS avg_order_review_score
FROM timed_reviews
GROUP BY ALL
