SELECT customer_state, list(seconds ORDER BY seconds) AS lead_seconds
FROM (
    SELECT
        customer_state,
        floor(epoch(order_delivered_customer_date - order_purchase_timestamp))::BIGINT AS seconds
    FROM clean_orders JOIN clean_customers USING (load_no, customer_id)
    WHERE load_no = 0 AND seconds IS NOT NULL
)
GROUP BY customer_state
