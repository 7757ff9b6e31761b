WITH entries AS (
    SELECT source_table AS table_name, amount, unnest(['staged', fate]) AS heading
    FROM (
        SELECT *, CASE
            WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN row_number() OVER (PARTITION BY source_table, id, position) = 1 THEN 'loaded'
            ELSE 'repeated'
        END AS fate
        FROM load_verdicts WHERE load_no = 0
    )
),
every_heading AS (
    SELECT
        table_name,
        unnest(['staged', 'repeated', 'quarantined', 'loaded', 'unaccounted']) AS heading
    FROM (
        SELECT unnest([
            'raw_customers', 'raw_sellers', 'raw_products',
            'raw_orders', 'raw_order_items', 'raw_payments'
        ]) AS table_name
    )
)
SELECT table_name, heading, count(entries.heading) AS row_count, coalesce(sum(amount), 0) AS amount
FROM every_heading LEFT JOIN entries USING (table_name, heading)
GROUP BY ALL
