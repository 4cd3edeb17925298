-- uses: order_details
SELECT
    count(*) AS delivered_orders,
    count(score) AS reviewed_orders,
    round(CAST(100 * count(score) / nullif(count(*), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS order_review_coverage,
    round(CAST(avg(score) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_order_review_score,
    round(CAST(median(score) AS DECIMAL(28, 9)), 2)::DOUBLE AS median_order_review_score,
    count(*) FILTER (score >= 4) AS positive_review_orders,
    round(CAST(100 * avg((score >= 4)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS positive_review_rate,
    count(*) FILTER (score <= 2) AS negative_review_orders,
    round(CAST(100 * avg((score <= 2)::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS negative_review_rate,
    count(*) FILTER (commented) AS orders_with_comment,
    round(CAST(100 * avg(commented::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS review_comment_rate
FROM order_details WHERE sold
