WITH filed AS (
    SELECT
        unnest(['purchase_date', 'seller', 'product']) AS lookup,
        unnest([purchase_date_id::VARCHAR, seller_id, product_id]) AS lookup_value,
        order_id, amount
    FROM facts
)
SELECT
    lookup, lookup_value, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
    sum(amount) AS revenue
FROM filed
GROUP BY lookup, lookup_value
QUALIFY lookup_value = max(lookup_value) OVER (PARTITION BY lookup)
