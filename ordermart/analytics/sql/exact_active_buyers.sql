SELECT
    CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
    year, month, count(*) AS order_count, count(DISTINCT customer_unique_id) AS buyers
FROM clean_orders
JOIN clean_customers USING (load_no, customer_id)
JOIN date_states ON date_states.load_no = 0 AND date_id = purchase_date_id
WHERE clean_orders.load_no = 0 AND customer_unique_id IS NOT NULL
GROUP BY ROLLUP (year, month)
HAVING order_count > 0
