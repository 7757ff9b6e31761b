WITH durations AS (
    SELECT
        purchase_month,
        unnest(['approval', 'handling', 'transit']) AS stage,
        epoch(unnest([
            order_approved_at - order_purchase_timestamp,
            order_delivered_carrier_date - order_approved_at,
            order_delivered_customer_date - order_delivered_carrier_date
        ])) / 3600 AS hours
    FROM clean_orders WHERE load_no = 0 AND purchase_month IS NOT NULL
)
SELECT
    purchase_month, stage,
    count(*) FILTER (hours < 0) AS negative_count,
    count(*) FILTER (hours >= 0) AS order_count,
    avg(hours) FILTER (hours >= 0) AS mean_hours,
    (list(hours ORDER BY hours) FILTER (hours >= 0))[ceil(0.5 * order_count)::INT] AS median_hours,
    (list(hours ORDER BY hours) FILTER (hours >= 0))[ceil(0.9 * order_count)::INT] AS p90_hours
FROM durations
WHERE hours IS NOT NULL
GROUP BY purchase_month, stage
