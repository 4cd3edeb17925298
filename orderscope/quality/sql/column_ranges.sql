SELECT
    'payment_installments' AS column_name,
    min(payment_installments)::DOUBLE AS min_value,
    max(payment_installments)::DOUBLE AS max_value,
    count(DISTINCT payment_installments) AS distinct_values
FROM raw_payments
UNION ALL SELECT 'review_score', min(review_score), max(review_score), count(DISTINCT review_score)
FROM raw_reviews
UNION ALL SELECT 'geolocation_lat', min(lat), max(lat), count(DISTINCT lat)
FROM raw_geolocation g(zip, lat)
UNION ALL SELECT 'geolocation_lng', min(lng), max(lng), count(DISTINCT lng)
FROM raw_geolocation g(zip, lat, lng)
UNION ALL SELECT 'product_category_name', NULL, NULL, count(DISTINCT product_category_name)
FROM raw_products
