SELECT
    table_name, date_trunc('month', purchase_date_id)::DATE AS purchase_month,
    count(*) AS row_count, sum(amount) AS amount
FROM final_states
WHERE table_name IN ('fact_order_item', 'fact_payment')
GROUP BY ALL
