SELECT * EXCLUDE (load_no) FROM customer_states
QUALIFY load_no = max(load_no) OVER (PARTITION BY customer_id)
