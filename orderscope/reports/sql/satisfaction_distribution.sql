-- uses: order_details
SELECT
    ['negative', 'neutral/mixed', 'positive'][1 + (score > 2)::INT + (score >= 4)::INT]
        AS satisfaction_group,
    count(*) AS reviewed_orders,
    round(CAST(100 * count(*) / nullif(sum(count(*)) OVER (), 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS reviewed_order_share,
    round(CAST(avg(score) AS DECIMAL(28, 9)), 2)::DOUBLE AS avg_order_review_score,
    count(*) FILTER (commented) AS orders_with_comment,
    round(CAST(100 * avg(commented::INT) AS DECIMAL(28, 9)), 2)::DOUBLE AS review_comment_rate
FROM order_details WHERE sold AND reviews > 0
GROUP BY satisfaction_group
