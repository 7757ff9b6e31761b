SELECT * EXCLUDE (load_no) FROM payment_states
QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id, payment_sequential)
