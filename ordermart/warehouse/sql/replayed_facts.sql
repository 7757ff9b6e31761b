WITH candidates AS (
    SELECT DISTINCT source_table, load_no, id AS order_id, position FROM load_verdicts
    QUALIFY load_no = max(load_no) OVER (PARTITION BY source_table, order_id, position)
        AND reason NOT IN ('null_key', 'conflicting_rows')
),
known_orders AS (
    SELECT order_id, customer_id, purchase_date_id, true AS is_known FROM clean_orders
    QUALIFY load_no = max(load_no) OVER (PARTITION BY order_id)
),
tried AS (
    SELECT
        'item' AS source, 'fact_order_item' AS table_name, order_id AS id, position,
        purchase_date_id, amount,
        customer_id IN (SELECT customer_id FROM clean_customers)
            AND seller_id IN (SELECT seller_id FROM clean_sellers)
            AND product_id IN (SELECT product_id FROM clean_products) AS is_recovered
    FROM candidates
    JOIN (SELECT *, order_item_id AS position FROM clean_items) USING (load_no, order_id, position)
    LEFT JOIN known_orders USING (order_id)
    WHERE source_table = 'raw_order_items'
    UNION ALL
    SELECT 'payment', 'fact_payment', order_id, position, purchase_date_id, payment_value, is_known
    FROM candidates
    JOIN (SELECT *, payment_sequential AS position FROM clean_payments)
        USING (load_no, order_id, position)
    LEFT JOIN known_orders USING (order_id)
    WHERE source_table = 'raw_payments'
)
SELECT
    source, id AS order_id, position,
    CASE
        WHEN is_recovered IS NOT TRUE THEN 'waiting'
        WHEN earlier.load_no IS NULL THEN 'inserted'
        ELSE 'merged'
    END AS outcome,
    if(outcome = 'inserted', tried.purchase_date_id, earlier.purchase_date_id) AS purchase_date_id,
    if(outcome = 'waiting', earlier.amount, tried.amount) AS amount
FROM tried LEFT JOIN final_states AS earlier USING (table_name, id, position)
