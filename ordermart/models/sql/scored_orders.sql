SELECT
    order_id,
    delivered_customer_date_id - purchase_date_id AS lead_time_days,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late,
    order_estimated_delivery_date IS NOT NULL AS has_estimate
FROM clean_orders
WHERE load_no = 0 AND purchase_date_id >= DATE '2024-07-01'
