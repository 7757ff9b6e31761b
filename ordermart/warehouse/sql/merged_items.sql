SELECT * EXCLUDE (load_no) FROM item_states
QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id, order_item_id)
