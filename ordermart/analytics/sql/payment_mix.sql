SELECT
    purchase_month, payment_type,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    sum(payment_value) AS amount,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY purchase_month), 0) AS share_pct,
    avg(payment_installments) AS mean_installments
FROM accepted_payments
WHERE load_no = 0 AND purchase_month IS NOT NULL
GROUP BY purchase_month, payment_type
