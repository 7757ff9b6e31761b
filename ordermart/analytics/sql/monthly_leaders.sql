SELECT
    purchase_month,
    (row_number() OVER (
        PARTITION BY purchase_month ORDER BY receita DESC, category_name_en NULLS LAST
    ))::INT AS position,
    category_name_en, receita,
    100 * receita / nullif(sum(receita) OVER (PARTITION BY purchase_month), 0) AS share_pct
FROM (
    SELECT purchase_month, product_category_name_english AS category_name_en, sum(amount) AS receita
    FROM facts WHERE purchase_month IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 3
