-- The columns of the staging tables, each as `name:type`.
layouts (target_table, layout) AS (VALUES
    ('raw_customers', 'customer_id:text customer_unique_id:text customer_zip_code_prefix:int
        customer_city:text customer_state:text'),
    ('raw_sellers', 'seller_id:text seller_zip_code_prefix:int seller_city:text seller_state:text'),
    ('raw_products', 'product_id:text product_category_name:text product_name_lenght:int
        product_description_lenght:int product_photos_qty:int product_weight_g:int
        product_length_cm:int product_height_cm:int product_width_cm:int'),
    ('raw_category_translation', 'product_category_name:text product_category_name_english:text'),
    ('raw_orders', 'order_id:text customer_id:text order_status:text order_purchase_timestamp:time
        order_approved_at:time order_delivered_carrier_date:time
        order_delivered_customer_date:time order_estimated_delivery_date:time'),
    ('raw_order_items', 'order_id:text order_item_id:int product_id:text seller_id:text
        shipping_limit_date:time price:money freight_value:money'),
    ('raw_payments', 'order_id:text payment_sequential:int payment_type:text
        payment_installments:int payment_value:money'),
    ('raw_reviews', 'review_id:text order_id:text review_score:int review_comment_title:text
        review_comment_message:text review_creation_date:time review_answer_timestamp:time')
),
split_records AS (
    SELECT
        *,
        regexp_extract_all(layout, '(\w+):', 1) AS names,
        regexp_extract_all(layout, ':(\w+)', 1) AS types,
        regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",\r\n]*))+') AS is_quoted_right,
        list_transform(
            regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1),
            lambda field: CASE
                WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                ELSE nullif(field, '')
            END
        ) AS fields
    FROM csv_records JOIN layouts USING (target_table)
    WHERE record_no <> 1
),
unfit_fields AS (
    SELECT record_id, min(position) AS position
    FROM (
        SELECT record_id, unnest(fields) AS field, unnest(types) AS type,
            generate_subscripts(fields, 1) AS position
        FROM split_records WHERE is_quoted_right AND len(fields) = len(types)
    )
    WHERE field IS NOT NULL AND NOT CASE type
        WHEN 'int' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND try_cast(field AS DECIMAL(12, 2)) IS NOT NULL
        WHEN 'time' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND field NOT LIKE '0000%' AND try_cast(field AS TIMESTAMP) IS NOT NULL
        ELSE true
    END
    GROUP BY record_id
),
checked_records AS (
    SELECT
        record_id, target_table, file_name, record_no, fields,
        CASE
            WHEN NOT is_quoted_right THEN 'quoting'
            WHEN len(fields) <> len(types) THEN 'field_count'
            WHEN position IS NOT NULL THEN 'value'
        END AS reason,
        names[position] AS bad_column
    FROM split_records LEFT JOIN unfit_fields USING (record_id)
)
