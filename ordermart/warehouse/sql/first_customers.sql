SELECT * EXCLUDE (load_no) FROM customer_states WHERE load_no = 0
