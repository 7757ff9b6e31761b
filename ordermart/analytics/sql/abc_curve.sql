WITH ranked AS (
    SELECT
        *, row_number() OVER ranking AS position,
        sum(receita) OVER ranking AS earned, sum(receita) OVER () AS total
    FROM (SELECT seller_id, sum(amount) AS receita FROM facts GROUP BY seller_id HAVING receita > 0)
    WINDOW ranking AS (ORDER BY receita DESC, seller_id)
)
SELECT
    seller_id, receita, position, 100 * earned / total AS cumulative_pct,
    CASE
        WHEN 100 * (earned - receita) < 80 * total THEN 'A'
        WHEN 100 * (earned - receita) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
