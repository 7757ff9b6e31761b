SELECT
    'on_time_delivery_rate' AS metric,
    100 * passed / tested AS ontime_pct,
    round_even(10000 * passed / tested, 0) / 100 AS value
FROM metrics
WHERE load_no = 0 AND dimension = 'timeliness'
