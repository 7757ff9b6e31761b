SELECT
    CASE WHEN product_weight_g > 0 THEN product_weight_g // 1000 END AS weight_kg,
    count(*) AS item_count,
    avg(freight_value) AS mean_freight,
    100 * sum(freight_value) / nullif(sum(amount), 0) AS freight_share_pct,
    avg(product_length_cm::DOUBLE * product_height_cm * product_width_cm / 1000) FILTER (
        product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
    ) AS mean_litres
FROM facts
WHERE amount IS NOT NULL
GROUP BY weight_kg
