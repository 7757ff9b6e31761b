SELECT source, id AS order_id, position, reason, count(*) AS staged_rows
FROM load_verdicts
JOIN (
    VALUES ('raw_order_items', 'item'), ('raw_payments', 'payment')
) AS sources(source_table, source) USING (source_table)
WHERE load_no = 0 AND reason IS NOT NULL
GROUP BY ALL
