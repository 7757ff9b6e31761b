SELECT
    (row_number() OVER (ORDER BY receita DESC NULLS FIRST, category_name_en NULLS LAST))::INT
        AS position,
    *
FROM (
    SELECT product_category_name_english AS category_name_en, sum(amount) AS receita
    FROM facts GROUP BY ALL
)
QUALIFY position <= 10
