SELECT * EXCLUDE (load_no) FROM product_states WHERE load_no = 0
