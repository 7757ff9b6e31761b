SELECT
    order_id, item_total, payment_total, difference,
    CASE
        WHEN items IS NULL THEN 'no_items'
        WHEN payments IS NULL THEN 'no_payments'
        WHEN difference IS NULL THEN 'unknown'
        WHEN difference > 1 THEN 'overpaid'
        WHEN difference < -1 THEN 'underpaid'
        ELSE 'match'
    END AS status
FROM order_totals
WHERE load_no = 0
