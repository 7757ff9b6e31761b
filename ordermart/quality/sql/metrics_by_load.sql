WITH versions AS (
    SELECT
        load_no AS since, order_id AS id, order_item_id AS position,
        'fact_order_item.' || unnest(['price', 'freight_value', 'purchase_date_id']) AS metric,
        unnest([price IS NULL, freight_value IS NULL, purchase_date_id IS NULL]) AS is_missing
    FROM item_states
    UNION ALL SELECT load_no, customer_id, NULL,
        'dim_customer.' || unnest(['city', 'state']), unnest([city IS NULL, state IS NULL])
    FROM customer_states
    UNION ALL SELECT load_no, product_id, NULL, 'dim_product.category_name', category_name IS NULL
    FROM product_states
),
stored_cells AS (
    SELECT load_no, metric, arg_max(is_missing, since) AS is_missing
    FROM loads JOIN versions ON since <= load_no
    GROUP BY load_no, metric, id, position
),
filled AS (
    SELECT
        load_no, metric,
        ((20000 * count(*) FILTER (NOT is_missing) + count(*)) // (2 * count(*))) / 100 AS value
    FROM stored_cells GROUP BY load_no, metric
),
lead_time_totals AS (
    SELECT load_no, count(days) AS row_count, coalesce(sum(days), 0) AS total_days
    FROM loads LEFT JOIN (
        SELECT
            load_no, order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days
        FROM sent_orders
    ) USING (load_no)
    GROUP BY load_no
)
SELECT
    load_no, dimension, metric, if(dimension = 'timeliness', 100 * passed / tested, value) AS value
FROM metrics WHERE dimension <> 'completeness'
UNION ALL SELECT load_no, dimension, metric, value
FROM loads JOIN metric_names ON dimension = 'completeness' LEFT JOIN filled USING (load_no, metric)
UNION ALL SELECT load_no, 'timeliness', 'lead_time_rows', row_count FROM lead_time_totals
UNION ALL SELECT load_no, 'timeliness', 'lead_time_total_days', total_days FROM lead_time_totals
