SELECT
    export_date, dimension, metric, value,
    lag(value) OVER (PARTITION BY metric ORDER BY export_date) AS previous_value
FROM metrics
WHERE load_no > 0
