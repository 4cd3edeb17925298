-- uses: known_data_issues, check_sales_reports, check_customer_reports, check_geography_reports
-- uses: check_seller_reports, check_payment_reports, check_delivery_reports, check_review_reports
SELECT
    suite,
    count(*) AS checks,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'KNOWN_DATA_ISSUE') AS known_issues,
    count(*) FILTER (status = 'FAIL') AS failed
FROM (
    SELECT 'known_data_issues' AS suite, status FROM known_data_issues
    UNION ALL SELECT 'check_sales_reports', status FROM check_sales_reports
    UNION ALL SELECT 'check_customer_reports', status FROM check_customer_reports
    UNION ALL SELECT 'check_geography_reports', status FROM check_geography_reports
    UNION ALL SELECT 'check_seller_reports', status FROM check_seller_reports
    UNION ALL SELECT 'check_payment_reports', status FROM check_payment_reports
    UNION ALL SELECT 'check_delivery_reports', status FROM check_delivery_reports
    UNION ALL SELECT 'check_review_reports', status FROM check_review_reports
)
GROUP BY suite
