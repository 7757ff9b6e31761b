WITH months AS (
    SELECT
        date_trunc('month', purchased)::DATE AS purchase_month,
        count(*) AS order_rows,
        count(*) FILTER (is_exempt OR delivered IS NOT NULL) AS has_date,
        count(*) FILTER (is_exempt OR delivered >= purchased) AS after_purchase,
        count(*) FILTER (delivered <= estimated) AS on_time,
        nullif(count(delivered <= estimated), 0) AS judged,
        avg(date_diff('day', purchased, delivered)) AS mean_lead_days
    FROM (
        SELECT
            order_purchase_timestamp AS purchased, order_delivered_customer_date AS delivered,
            order_estimated_delivery_date AS estimated,
            order_status IS DISTINCT FROM 'delivered' AS is_exempt
        FROM raw_orders
    )
    GROUP BY purchase_month
)
SELECT
    purchase_month, order_rows,
    ((20000 * has_date + order_rows) // (2 * order_rows)) / 100 AS has_date_pct,
    ((20000 * after_purchase + order_rows) // (2 * order_rows)) / 100 AS after_purchase_pct,
    ((20000 * on_time + judged) // (2 * judged)) / 100 AS ontime_pct,
    mean_lead_days
FROM months
