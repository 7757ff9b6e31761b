WITH months AS (
    SELECT purchase_month, (100 * sum(amount))::HUGEINT AS cents, count(DISTINCT order_id) AS orders
    FROM facts WHERE purchase_month IS NOT NULL GROUP BY purchase_month
)
SELECT
    year(purchase_month)::SMALLINT AS year,
    month(purchase_month)::SMALLINT AS month,
    ((2 * cents + sign(cents) * orders) // (2 * orders))::DECIMAL(36, 0) * 0.01 AS ticket_medio
FROM months
ORDER BY purchase_month
