SELECT * EXCLUDE (load_no) FROM seller_states
QUALIFY load_no = max(load_no) OVER (PARTITION BY seller_id)
