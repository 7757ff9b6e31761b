SELECT seller_id, sum(amount) AS receita
FROM facts
GROUP BY seller_id
ORDER BY receita DESC NULLS FIRST, seller_id
