states AS (
    SELECT unnest(string_split(
        'AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO', ' '
    )) AS code
),
order_totals AS (
    SELECT *, payment_total - item_total AS difference
    FROM (
        SELECT load_no, order_id, sum(price + freight_value) AS item_total, count(*) AS items
        FROM sent_items GROUP BY load_no, order_id
    )
    FULL JOIN (
        SELECT load_no, order_id, sum(payment_value) AS payment_total, count(*) AS payments
        FROM sent_payments GROUP BY load_no, order_id
    ) USING (load_no, order_id)
    WHERE order_id IS NOT NULL
),

-- One row for each thing that a percentage tests.
verdicts (load_no, metric, entity_id, passes) AS (
    SELECT load_no, 'price>0', order_id, price > 0 FROM sent_items
    UNION ALL SELECT load_no, 'freight>=0', order_id, freight_value >= 0 FROM sent_items
    UNION ALL SELECT load_no, 'seller_state in UF', seller_id, seller_state IN (FROM states)
    FROM sent_sellers
    UNION ALL SELECT load_no, 'customer_state in UF', customer_id, customer_state IN (FROM states)
    FROM sent_customers
    UNION ALL SELECT load_no, 'dims>0 (produto)', product_id,
        least(product_weight_g, product_length_cm, product_height_cm, product_width_cm, 1) > 0
    FROM sent_products
    UNION ALL SELECT load_no, 'delivered_has_date', order_id,
        order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL
    FROM sent_orders
    UNION ALL SELECT load_no, 'delivered_after_purchase', order_id,
        order_status IS DISTINCT FROM 'delivered'
        OR order_delivered_customer_date >= order_purchase_timestamp
    FROM sent_orders
    UNION ALL SELECT load_no, 'shipping_limit_after_purchase', order_id,
        shipping_limit_date >= order_purchase_timestamp
    FROM sent_items JOIN sent_orders USING (load_no, order_id)
    UNION ALL SELECT load_no, 'sum(payments)≈sum(items)', order_id, difference BETWEEN -1 AND 1
    FROM order_totals WHERE items > 0 AND payments > 0
    UNION ALL SELECT load_no, 'ontime_pct', order_id,
        order_delivered_customer_date <= order_estimated_delivery_date AS on_time
    FROM sent_orders WHERE on_time IS NOT NULL
    UNION ALL SELECT 0, 'fact_order_item.price', order_id, price IS NOT NULL FROM facts
    UNION ALL SELECT 0, 'fact_order_item.freight_value', order_id, freight_value IS NOT NULL
    FROM facts
    UNION ALL SELECT 0, 'fact_order_item.purchase_date_id', order_id, purchase_date_id IS NOT NULL
    FROM facts
    UNION ALL SELECT load_no, 'dim_customer.city', customer_id, customer_city IS NOT NULL
    FROM clean_customers
    UNION ALL SELECT load_no, 'dim_customer.state', customer_id, customer_state IS NOT NULL
    FROM clean_customers
    UNION ALL SELECT load_no, 'dim_product.category_name', product_id,
        product_category_name IS NOT NULL
    FROM clean_products
),

-- One row for each staged row whose key should be unique.
staged_keys (load_no, metric, key) AS (
    SELECT load_no, 'raw_customers.customer_id', customer_id FROM sent_customers
    UNION ALL SELECT load_no, 'raw_sellers.seller_id', seller_id FROM sent_sellers
    UNION ALL SELECT load_no, 'raw_products.product_id', product_id FROM sent_products
    UNION ALL SELECT load_no, 'raw_orders.order_id', order_id FROM sent_orders
    UNION ALL SELECT load_no, 'raw_order_items(order_id,order_item_id)',
        row(order_id, order_item_id)::VARCHAR
    FROM sent_items
    UNION ALL SELECT load_no, 'raw_payments(order_id,payment_sequential)',
        row(order_id, payment_sequential)::VARCHAR
    FROM sent_payments
),
metric_names (dimension, metric) AS (
    SELECT 'completeness', unnest([
        'fact_order_item.price', 'fact_order_item.freight_value',
        'fact_order_item.purchase_date_id', 'dim_customer.city', 'dim_customer.state',
        'dim_product.category_name'
    ])
    UNION ALL SELECT 'uniqueness', unnest([
        'raw_customers.customer_id', 'raw_sellers.seller_id', 'raw_products.product_id',
        'raw_orders.order_id', 'raw_order_items(order_id,order_item_id)',
        'raw_payments(order_id,payment_sequential)'
    ])
    UNION ALL SELECT 'validity', unnest([
        'price>0', 'freight>=0', 'seller_state in UF', 'customer_state in UF', 'dims>0 (produto)'
    ])
    UNION ALL SELECT 'consistency', unnest([
        'delivered_has_date', 'delivered_after_purchase', 'shipping_limit_after_purchase',
        'sum(payments)≈sum(items)'
    ])
    UNION ALL SELECT 'timeliness', 'ontime_pct'
),

-- Every metric of every load. Percentages are rounded half up on whole numbers.
metrics AS (
    SELECT
        load_no, export_date, dimension, metric, passed, tested,
        CASE dimension
            WHEN 'uniqueness' THEN coalesce(duplicates, 0)
            ELSE ((20000 * passed + tested) // (2 * tested)) / 100
        END AS value
    FROM loads JOIN metric_names ON load_no = 0 OR dimension <> 'completeness'
    LEFT JOIN (
        SELECT load_no, metric, count(*) FILTER (passes) AS passed, count(*) AS tested
        FROM verdicts GROUP BY ALL
    ) USING (load_no, metric)
    LEFT JOIN (
        SELECT load_no, metric, count(*) - count(DISTINCT key) AS duplicates
        FROM staged_keys GROUP BY ALL
    ) USING (load_no, metric)
),
monitored AS (
    SELECT dimension, metric, if(dimension = 'timeliness', 100 * passed / tested, value) AS value
    FROM metrics WHERE load_no = 0
)
