WITH changes AS (
    FROM customer_states
    WINDOW history AS (PARTITION BY customer_id ORDER BY load_no)
    QUALIFY row_number() OVER history = 1
        OR customer_unique_id IS DISTINCT FROM lag(customer_unique_id) OVER history
        OR zip_prefix IS DISTINCT FROM lag(zip_prefix) OVER history
        OR city IS DISTINCT FROM lag(city) OVER history
        OR state IS DISTINCT FROM lag(state) OVER history
)
SELECT
    customer_id, customer_unique_id, zip_prefix, city, state,
    (row_number() OVER history)::INT AS version,
    export_date AS valid_from,
    lead(export_date) OVER history AS valid_to,
    load_no = max(load_no) OVER (PARTITION BY customer_id) AS is_current
FROM changes JOIN loads USING (load_no)
WINDOW history AS (PARTITION BY customer_id ORDER BY load_no)
