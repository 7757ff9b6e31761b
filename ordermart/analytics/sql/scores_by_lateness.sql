SELECT
    (delivered_customer_date_id - estimated_delivery_date_id)::INT AS days_late,
    count(*) AS review_count,
    avg(review_score) AS mean_score,
    count(*) FILTER (review_score IN (1, 2)) AS low_scores,
    count(nullif(review_comment_message, '')) AS with_message
FROM (SELECT DISTINCT * FROM raw_reviews) JOIN clean_orders USING (order_id)
WHERE load_no = 0 AND review_score BETWEEN 1 AND 5 AND days_late IS NOT NULL
GROUP BY days_late
