WITH seller_orders AS (
    SELECT
        seller_id, order_id,
        order_delivered_customer_date <= order_estimated_delivery_date AS on_time,
        sum(amount) AS revenue,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed
    FROM facts GROUP BY ALL
),
scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM (SELECT DISTINCT * FROM raw_reviews WHERE review_score BETWEEN 1 AND 5) GROUP BY order_id
)
SELECT
    seller_id, sum(revenue) AS revenue, sum(missed)::BIGINT AS missed_limits,
    count(*) AS order_count, avg(100 * on_time::INT) AS ontime_pct, avg(score) AS mean_score
FROM seller_orders LEFT JOIN scores USING (order_id)
GROUP BY seller_id
