SELECT * EXCLUDE (load_no) FROM seller_states WHERE load_no = 0
