SELECT
    record_id, fields[1] AS order_id, fields[2]::INT AS order_item_id, fields[3] AS product_id,
    fields[4] AS seller_id, fields[5]::TIMESTAMP AS shipping_limit_date,
    fields[6]::DECIMAL(12, 2) AS price, fields[7]::DECIMAL(12, 2) AS freight_value
FROM checked_records
WHERE target_table = 'raw_order_items' AND reason IS NULL
