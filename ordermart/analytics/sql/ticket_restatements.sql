WITH stored AS (
    SELECT loads.load_no, order_id, purchase_date_id, price + freight_value AS amount
    FROM loads JOIN item_states ON item_states.load_no <= loads.load_no
    QUALIFY item_states.load_no
        = max(item_states.load_no) OVER (PARTITION BY loads.load_no, order_id, order_item_id)
),
months AS (
    SELECT
        load_no,
        year(purchase_date_id)::SMALLINT AS year, month(purchase_date_id)::SMALLINT AS month,
        count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
    FROM stored WHERE purchase_date_id IS NOT NULL GROUP BY ALL
)
SELECT
    *,
    (((200 * revenue)::HUGEINT + sign(revenue) * order_count) // (2 * order_count))::DECIMAL(36, 0)
        * 0.01 AS ticket_medio
FROM months
WINDOW history AS (PARTITION BY year, month ORDER BY load_no)
QUALIFY order_count IS DISTINCT FROM lag(order_count) OVER history
    OR revenue IS DISTINCT FROM lag(revenue) OVER history
