WITH versions AS (
    SELECT
        unnest(['purchase_date', 'seller', 'product']) AS lookup,
        unnest([purchase_date_id::VARCHAR, seller_id, product_id]) AS lookup_value, *
    FROM (
        SELECT * RENAME (load_no AS since), lead(load_no) OVER history AS until
        FROM item_states
        WINDOW history AS (PARTITION BY order_id, order_item_id ORDER BY load_no)
    )
),
first_sizes AS (
    SELECT lookup, lookup_value, count(*) AS size FROM versions WHERE since = 0 GROUP BY ALL
),
chosen AS (
    SELECT lookup, CASE lookup
        WHEN 'purchase_date' THEN max(lookup_value)
        ELSE first(lookup_value ORDER BY size DESC, lookup_value)
    END AS lookup_value
    FROM first_sizes GROUP BY lookup
)
SELECT
    load_no, lookup, lookup_value, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    count(delivered_customer_date_id) AS delivered_items, sum(price + freight_value) AS revenue
FROM versions
JOIN chosen USING (lookup, lookup_value)
JOIN loads ON since <= load_no AND (until IS NULL OR load_no < until)
GROUP BY ALL
