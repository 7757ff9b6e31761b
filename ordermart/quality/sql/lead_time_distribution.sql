WITH lead_times AS (
    SELECT date_diff('day', order_purchase_timestamp, order_delivered_customer_date) AS days
    FROM raw_orders
),
bins AS (
    SELECT
        unnest(range(30)) AS bin,
        min(days) - if(min(days) = max(days), 0.5, 0) AS low,
        max(days) + if(min(days) = max(days), 0.5, 0) AS high
    FROM lead_times
    HAVING count(days) > 0
)
SELECT
    bin::INT AS bin,
    low + bin * (high - low) / 30 AS lower_edge,
    low + (bin + 1) * (high - low) / 30 AS upper_edge,
    count(days) AS deliveries
FROM bins LEFT JOIN lead_times
    ON 30 * (days - low) >= bin * (high - low)
    AND (30 * (days - low) < (bin + 1) * (high - low) OR bin = 29)
GROUP BY bin, low, high
