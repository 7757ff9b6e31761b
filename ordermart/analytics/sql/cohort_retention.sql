WITH purchases AS (
    SELECT
        customer_unique_id, purchase_month,
        min(purchase_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM clean_orders JOIN clean_customers USING (load_no, customer_id)
    WHERE load_no = 0 AND purchase_month IS NOT NULL AND customer_unique_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases GROUP BY cohort_month
)
SELECT
    cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers, count(*) AS order_count,
    cohort_size, 100 * active_buyers / cohort_size AS retention_pct
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
