-- uses: purchases
WITH buyers AS (
    SELECT min(month) AS cohort_month, list(month) AS active, max(max(month)) OVER () AS horizon
    FROM purchases GROUP BY customer_unique_id
),
ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, horizon) + 1))::INT AS month_number
    FROM buyers
)
SELECT
    cohort_month,
    month_number,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(active, (cohort_month + to_months(month_number))::DATE))
        AS active_customers,
    round(CAST(100 * active_customers / nullif(cohort_size, 0) AS DECIMAL(28, 9)), 2)::DOUBLE
        AS retention_rate
FROM ages
GROUP BY cohort_month, month_number
