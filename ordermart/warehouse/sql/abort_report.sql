WITH proposed AS (
    SELECT 'dim_customer' AS table_name, load_no, customer_id AS id, 0 AS position
    FROM (SELECT DISTINCT * FROM sent_customers)
    UNION ALL
    SELECT 'dim_seller', load_no, seller_id, 0 FROM (SELECT DISTINCT * FROM sent_sellers)
    UNION ALL
    SELECT 'dim_product', load_no, product_id, 0 FROM (
        SELECT DISTINCT *
        FROM sent_products LEFT JOIN raw_category_translation USING (product_category_name)
    )
    UNION ALL
    SELECT 'fact_order_item', load_no, order_id, order_item_id
    FROM sent_items
    JOIN sent_orders USING (load_no, order_id)
    JOIN sent_customers USING (load_no, customer_id)
    JOIN sent_sellers USING (load_no, seller_id)
    JOIN sent_products USING (load_no, product_id)
    UNION ALL
    SELECT 'fact_payment', load_no, order_id, payment_sequential
    FROM sent_payments JOIN sent_orders USING (load_no, order_id)
),
keys AS (
    SELECT table_name, load_no, id IS NULL OR position IS NULL AS is_null, count(*) AS copies
    FROM proposed GROUP BY table_name, load_no, id, position
)
SELECT
    load_no, table_name,
    coalesce(sum(copies), 0)::BIGINT AS proposed_rows,
    coalesce(sum(copies) FILTER (is_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT is_null AND copies > 1) AS repeated_keys,
    null_key_rows + repeated_keys > 0 AS would_abort
FROM loads JOIN table_names ON table_name <> 'dim_date'
LEFT JOIN keys USING (load_no, table_name)
GROUP BY load_no, table_name
