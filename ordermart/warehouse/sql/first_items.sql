SELECT * EXCLUDE (load_no) FROM item_states WHERE load_no = 0
