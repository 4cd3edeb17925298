SELECT
    review_score,
    count(*) AS reviews_count,
    count(*) FILTER (replace(review_comment_message, ' ', '') <> '') AS comments_count,
    100 * comments_count / reviews_count AS comment_rate
FROM raw_reviews
WHERE order_id IN (SELECT order_id FROM raw_orders WHERE order_status = 'delivered')
GROUP BY review_score
