WITH windows AS (
    SELECT
        window_start, count(*) AS item_rows,
        count(*) FILTER (price > 0) AS prices, count(*) FILTER (freight_value >= 0) AS freights
    FROM (
        SELECT *, shipping_limit_date::DATE - unnest(range(7))::INT AS window_start
        FROM raw_order_items WHERE shipping_limit_date IS NOT NULL
    )
    GROUP BY window_start
)
SELECT
    window_start, item_rows,
    ((20000 * prices + item_rows) // (2 * item_rows)) / 100 AS price_pass_pct,
    ((20000 * freights + item_rows) // (2 * item_rows)) / 100 AS freight_pass_pct,
    price_pass_pct < 98 OR freight_pass_pct < 98 AS below_target
FROM windows
