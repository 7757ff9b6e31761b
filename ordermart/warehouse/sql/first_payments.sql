SELECT * EXCLUDE (load_no) FROM payment_states WHERE load_no = 0
