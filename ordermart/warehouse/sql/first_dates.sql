SELECT * EXCLUDE (load_no) FROM date_states WHERE load_no = 0
