WITH sendings AS (
    SELECT
        export_date,
        load_no = min(load_no) OVER (PARTITION BY order_id) AS is_new,
        export_date - min(order_purchase_timestamp)::DATE AS delay
    FROM sent_orders JOIN loads USING (load_no)
    WHERE order_id IS NOT NULL
    GROUP BY load_no, export_date, order_id
)
SELECT
    export_date,
    count(*) AS orders_sent,
    count(*) FILTER (is_new) AS new_orders,
    count(*) FILTER (is_new AND delay > 7) AS late_orders,
    avg(delay) FILTER (is_new) AS mean_delay_days,
    (max(delay) FILTER (is_new))::INT AS max_delay_days
FROM sendings
WHERE export_date IS NOT NULL
GROUP BY export_date
