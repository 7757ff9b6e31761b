SELECT
    seller_state, customer_state,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(amount) AS revenue, avg(freight_value) AS mean_freight,
    avg(date_diff('day', purchase_date_id, delivered_customer_date_id)) AS mean_days,
    avg(100 * (order_delivered_customer_date <= order_estimated_delivery_date)::INT) AS ontime_pct
FROM facts
GROUP BY seller_state, customer_state
