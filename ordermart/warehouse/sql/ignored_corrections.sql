WITH cells AS (
    SELECT
        load_no, order_id, order_item_id,
        unnest([
            'customer_id', 'seller_id', 'product_id', 'purchase_date_id', 'approved_date_id',
            'shipping_limit_date_id', 'estimated_delivery_date_id'
        ]) AS column_name,
        unnest([
            customer_id, seller_id, product_id, purchase_date_id::TEXT, approved_date_id::TEXT,
            shipping_limit_date_id::TEXT, estimated_delivery_date_id::TEXT
        ]) AS value
    FROM accepted_items
)
SELECT
    order_id, order_item_id, column_name,
    first(value ORDER BY load_no) AS stored_value, last(value ORDER BY load_no) AS latest_value
FROM cells
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM latest_value
