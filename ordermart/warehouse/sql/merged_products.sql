SELECT * EXCLUDE (load_no) FROM product_states
QUALIFY load_no = max(load_no) OVER (PARTITION BY product_id)
