SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    year, quarter, month,
    count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(price) AS merchandise, sum(freight_value) AS freight, sum(amount) AS revenue
FROM facts JOIN date_states ON date_states.load_no = 0 AND date_id = purchase_date_id
GROUP BY ROLLUP (year, quarter, month)
HAVING item_count > 0
