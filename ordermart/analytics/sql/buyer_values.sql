SELECT
    customer_unique_id,
    count(DISTINCT order_id) AS order_count,
    min(purchase_date_id) AS first_purchase,
    max(purchase_date_id) AS last_purchase,
    (max(last_purchase) OVER () - last_purchase)::INT AS recency_days,
    coalesce(sum(amount), 0) AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS quintile
FROM facts
WHERE purchase_date_id IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
