WITH expected AS (
    SELECT
        purchase_date_id AS purchased, delivered_customer_date_id AS arrived,
        estimated_delivery_date_id AS due
    FROM clean_orders
    WHERE load_no = 0 AND purchased IS NOT NULL AND (arrived < purchased) IS NOT TRUE
        AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
),
days AS (
    SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE AS day
    FROM expected
)
SELECT
    day,
    count(*) FILTER (purchased = day) AS placed,
    count(*) FILTER (arrived = day) AS delivered,
    count(*) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
    count(*) FILTER ((arrived IS NULL OR arrived > day) AND due <= day) AS overdue
FROM days JOIN expected ON purchased <= day
GROUP BY day
