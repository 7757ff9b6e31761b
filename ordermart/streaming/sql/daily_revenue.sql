SELECT
    purchase_date_id AS purchase_date, count(*) AS item_count, sum(price + freight_value) AS revenue
FROM (SELECT DISTINCT * FROM raw_order_items) JOIN clean_orders USING (order_id)
WHERE load_no = 0 AND purchase_date_id IS NOT NULL
GROUP BY purchase_date_id
