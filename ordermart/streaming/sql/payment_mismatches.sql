SELECT *, payment_total - item_total AS difference
FROM (SELECT order_id, sum(price + freight_value) AS item_total FROM raw_order_items GROUP BY ALL)
JOIN (SELECT order_id, sum(payment_value) AS payment_total FROM raw_payments GROUP BY ALL)
    USING (order_id)
WHERE (difference BETWEEN -1 AND 1) IS NOT TRUE
