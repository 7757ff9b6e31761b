SELECT product_category_name, list(price) AS prices
FROM clean_items JOIN clean_products USING (load_no, product_id)
WHERE load_no = 0 AND price > 0
GROUP BY product_category_name
