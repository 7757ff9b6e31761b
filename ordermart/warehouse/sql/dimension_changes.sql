WITH cells AS (
    SELECT
        load_no, 'customer' AS dimension, customer_id AS natural_id,
        unnest(['customer_unique_id', 'zip_prefix', 'city', 'state']) AS column_name,
        unnest([customer_unique_id, zip_prefix::VARCHAR, city, state]) AS new_value
    FROM customer_states
    UNION ALL
    SELECT
        load_no, 'seller', seller_id,
        unnest(['zip_prefix', 'city', 'state']), unnest([zip_prefix::VARCHAR, city, state])
    FROM seller_states
)
SELECT
    export_date, dimension, natural_id, column_name,
    lag(new_value) OVER history AS old_value, new_value
FROM cells JOIN loads USING (load_no)
WINDOW history AS (PARTITION BY dimension, natural_id, column_name ORDER BY load_no)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
