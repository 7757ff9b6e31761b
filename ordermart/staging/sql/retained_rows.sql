WITH sent AS (
    SELECT 0 AS load_no, 'raw_products' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells
    FROM raw_products
    UNION ALL SELECT load_no, 'raw_products', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT load_no, product_row.* FROM later WHERE product_row IS NOT NULL)
    UNION ALL SELECT load_no, 'raw_category_translation', [UNPACK(COLUMNS(*)::VARCHAR)]
    FROM (SELECT load_no FROM loads), raw_category_translation
    UNION ALL SELECT load_no, 'raw_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_customers
    UNION ALL SELECT load_no, 'raw_sellers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_sellers
    UNION ALL SELECT load_no, 'raw_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_orders
    UNION ALL SELECT load_no, 'raw_order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_items
    UNION ALL SELECT load_no, 'raw_payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_payments
    UNION ALL SELECT load_no, 'raw_reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sent_reviews
),
every_table AS (
    SELECT load_no, unnest([
        'raw_customers', 'raw_sellers', 'raw_products', 'raw_category_translation',
        'raw_orders', 'raw_order_items', 'raw_payments', 'raw_reviews'
    ]) AS table_name
    FROM loads
)
SELECT
    load_no, table_name, count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
    lag(count(cells), 1, 0) OVER (PARTITION BY table_name ORDER BY load_no) AS discarded_rows,
    count(cells) AS stored_rows
FROM every_table LEFT JOIN sent USING (load_no, table_name)
GROUP BY load_no, table_name
