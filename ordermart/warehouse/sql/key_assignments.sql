SELECT
    replace(table_name, 'dim_', '') AS dimension, load_no, id AS natural_id,
    load_no = min(load_no) OVER (PARTITION BY table_name, id) AS is_new
FROM all_states
WHERE table_name IN ('dim_customer', 'dim_seller', 'dim_product')
