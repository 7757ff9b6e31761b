SELECT
    category_name_en, count(*) AS item_count, count(DISTINCT product_id) AS product_count,
    sum(price + freight_value) AS receita
FROM (FROM item_states QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id, order_item_id))
JOIN (FROM product_states QUALIFY load_no = max(load_no) OVER (PARTITION BY product_id))
    USING (product_id)
GROUP BY category_name_en
