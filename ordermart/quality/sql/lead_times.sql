SELECT (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS lead_time_days
FROM raw_orders
WHERE lead_time_days IS NOT NULL
