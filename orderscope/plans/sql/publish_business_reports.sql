-- uses: business_kpis, monthly_dynamics, category_performance, top_products, purchase_frequency
-- uses: customer_value, new_vs_returning, cohort_retention, buyer_rfm, customer_states
-- uses: top_cities, seller_states, geolocation_coverage, distance_summary, top_sellers
-- uses: seller_concentration, payment_methods, installment_distribution, installment_usage
-- uses: multiple_payments, primary_payment_value, delivery_performance, fulfillment_stages
-- uses: monthly_delivery, state_delivery, freight_metrics, state_freight, review_metrics
-- uses: satisfaction_distribution, monthly_reviews, reviews_by_timeliness
SELECT 'business_kpis' AS report, count(*) AS row_count FROM business_kpis
UNION ALL SELECT 'monthly_dynamics', count(*) FROM monthly_dynamics
UNION ALL SELECT 'category_performance', count(*) FROM category_performance
UNION ALL SELECT 'top_products', count(*) FROM top_products
UNION ALL SELECT 'purchase_frequency', count(*) FROM purchase_frequency
UNION ALL SELECT 'customer_value', count(*) FROM customer_value
UNION ALL SELECT 'new_vs_returning', count(*) FROM new_vs_returning
UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
UNION ALL SELECT 'buyer_rfm', count(*) FROM buyer_rfm
UNION ALL SELECT 'customer_states', count(*) FROM customer_states
UNION ALL SELECT 'top_cities', count(*) FROM top_cities
UNION ALL SELECT 'seller_states', count(*) FROM seller_states
UNION ALL SELECT 'geolocation_coverage', count(*) FROM geolocation_coverage
UNION ALL SELECT 'distance_summary', count(*) FROM distance_summary
UNION ALL SELECT 'top_sellers', count(*) FROM top_sellers
UNION ALL SELECT 'seller_concentration', count(*) FROM seller_concentration
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'installment_distribution', count(*) FROM installment_distribution
UNION ALL SELECT 'installment_usage', count(*) FROM installment_usage
UNION ALL SELECT 'multiple_payments', count(*) FROM multiple_payments
UNION ALL SELECT 'primary_payment_value', count(*) FROM primary_payment_value
UNION ALL SELECT 'delivery_performance', count(*) FROM delivery_performance
UNION ALL SELECT 'fulfillment_stages', count(*) FROM fulfillment_stages
UNION ALL SELECT 'monthly_delivery', count(*) FROM monthly_delivery
UNION ALL SELECT 'state_delivery', count(*) FROM state_delivery
UNION ALL SELECT 'freight_metrics', count(*) FROM freight_metrics
UNION ALL SELECT 'state_freight', count(*) FROM state_freight
UNION ALL SELECT 'review_metrics', count(*) FROM review_metrics
UNION ALL SELECT 'satisfaction_distribution', count(*) FROM satisfaction_distribution
UNION ALL SELECT 'monthly_reviews', count(*) FROM monthly_reviews
UNION ALL SELECT 'reviews_by_timeliness', count(*) FROM reviews_by_timeliness
