SELECT
    order_id, order_status, export_date AS last_export,
    (today - estimated_delivery_date_id)::INT AS days_overdue
FROM (FROM clean_orders QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id))
JOIN (SELECT *, max(export_date) OVER () AS today FROM loads) USING (load_no)
WHERE order_delivered_customer_date IS NULL
    AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
    AND estimated_delivery_date_id < today
