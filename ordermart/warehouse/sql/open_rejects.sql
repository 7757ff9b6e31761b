SELECT
    table_name, id AS entity_id, position, reason,
    count(reason) OVER sendings AS times_rejected,
    load_no AS last_sent_load,
    max(load_no) FILTER (WHERE reason IS NULL) OVER sendings AS last_accepted_load
FROM (SELECT DISTINCT source_table, load_no, id, position, reason FROM load_verdicts)
JOIN (
    VALUES
        ('raw_customers', 'dim_customer'), ('raw_sellers', 'dim_seller'),
        ('raw_products', 'dim_product'), ('raw_order_items', 'fact_order_item'),
        ('raw_payments', 'fact_payment'), ('raw_orders', 'loaded_orders')
) AS targets(source_table, table_name) USING (source_table)
WINDOW sendings AS (PARTITION BY table_name, id, position)
QUALIFY load_no = max(load_no) OVER sendings AND reason <> 'null_key'
