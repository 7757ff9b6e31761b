-- Load 0 is the first export; each later export date is one more load.
loads AS (
    SELECT 0 AS load_no, NULL::DATE AS export_date
    UNION ALL
    SELECT (row_number() OVER (ORDER BY export_date))::INT, export_date
    FROM (SELECT DISTINCT export_date FROM later_exports)
),
later AS (SELECT * FROM later_exports JOIN loads USING (export_date)),

-- Every row of every load, as it was sent.
sent_customers AS (
    SELECT 0 AS load_no, * FROM raw_customers
    UNION ALL SELECT load_no, customer_row.* FROM later WHERE customer_row IS NOT NULL
),
sent_sellers AS (
    SELECT 0 AS load_no, * FROM raw_sellers
    UNION ALL SELECT load_no, seller_row.* FROM later WHERE seller_row IS NOT NULL
),
sent_products AS (
    SELECT * EXCLUDE (product_name_lenght, product_description_lenght, product_photos_qty) FROM (
        SELECT 0 AS load_no, * FROM raw_products
        UNION ALL SELECT load_no, product_row.* FROM later WHERE product_row IS NOT NULL
    )
),
sent_orders AS (
    SELECT 0 AS load_no, * FROM raw_orders
    UNION ALL SELECT load_no, order_row.* FROM later WHERE order_row IS NOT NULL
),
sent_items AS (
    SELECT 0 AS load_no, * FROM raw_order_items
    UNION ALL SELECT load_no, item_row.* FROM later WHERE item_row IS NOT NULL
),
sent_payments AS (
    SELECT 0 AS load_no, * FROM raw_payments
    UNION ALL SELECT load_no, payment_row.* FROM later WHERE payment_row IS NOT NULL
),
sent_reviews AS (
    SELECT 0 AS load_no, * FROM raw_reviews
    UNION ALL SELECT load_no, review_row.* FROM later WHERE review_row IS NOT NULL
),

-- Per load, without repeats, null keys and keys whose rows differ.
clean_customers AS (
    FROM (SELECT DISTINCT * FROM sent_customers WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY load_no, customer_id) = 1
),
clean_sellers AS (
    FROM (SELECT DISTINCT * FROM sent_sellers WHERE seller_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY load_no, seller_id) = 1
),
clean_translations AS (
    FROM (SELECT DISTINCT * FROM raw_category_translation)
    QUALIFY count(*) OVER (PARTITION BY product_category_name) = 1
),
clean_products AS (
    FROM (SELECT DISTINCT * FROM sent_products WHERE product_id IS NOT NULL)
    LEFT JOIN clean_translations USING (product_category_name)
    QUALIFY count(*) OVER (PARTITION BY load_no, product_id) = 1
),
clean_orders AS (
    SELECT
        *,
        order_purchase_timestamp::DATE AS purchase_date_id,
        order_approved_at::DATE AS approved_date_id,
        order_delivered_customer_date::DATE AS delivered_customer_date_id,
        order_estimated_delivery_date::DATE AS estimated_delivery_date_id,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM (SELECT DISTINCT * FROM sent_orders WHERE order_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY load_no, order_id) = 1
),
clean_items AS (
    SELECT *, shipping_limit_date::DATE AS shipping_limit_date_id, price + freight_value AS amount
    FROM (SELECT DISTINCT * FROM sent_items)
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY load_no, order_id, order_item_id) = 1
),
clean_payments AS (
    FROM (SELECT DISTINCT * FROM sent_payments)
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY load_no, order_id, payment_sequential) = 1
),

-- What each load accepts into the calendar and the facts.
accepted_dates AS (
    SELECT DISTINCT load_no, moment::DATE AS date_id FROM (
        SELECT load_no, unnest([
            order_purchase_timestamp, order_approved_at,
            order_delivered_customer_date, order_estimated_delivery_date
        ]) AS moment FROM sent_orders
        UNION ALL SELECT load_no, shipping_limit_date FROM sent_items
        UNION ALL SELECT load_no, review_creation_date FROM sent_reviews
        UNION ALL SELECT load_no, review_answer_timestamp FROM sent_reviews
    )
    WHERE moment IS NOT NULL
),
accepted_items AS (
    FROM clean_items
    JOIN clean_orders USING (load_no, order_id)
    JOIN clean_customers USING (load_no, customer_id)
    JOIN clean_sellers USING (load_no, seller_id)
    JOIN clean_products USING (load_no, product_id)
),
accepted_payments AS (FROM clean_payments JOIN clean_orders USING (load_no, order_id)),
facts AS (FROM accepted_items WHERE load_no = 0),

-- Every row sent for a keyed table, with the reason for which its load drops it, if any.
load_verdicts AS (
    SELECT
        'raw_customers' AS source_table, load_no, customer_id AS id, NULL::INT AS position,
        NULL::DECIMAL(38, 2) AS amount,
        CASE
            WHEN customer_id IS NULL THEN 'null_key'
            WHEN clean_customers.customer_id IS NULL THEN 'conflicting_rows'
        END AS reason
    FROM sent_customers LEFT JOIN clean_customers USING (load_no, customer_id)
    UNION ALL SELECT 'raw_sellers', load_no, seller_id, NULL, NULL,
        CASE
            WHEN seller_id IS NULL THEN 'null_key'
            WHEN clean_sellers.seller_id IS NULL THEN 'conflicting_rows'
        END
    FROM sent_sellers LEFT JOIN clean_sellers USING (load_no, seller_id)
    UNION ALL SELECT 'raw_products', load_no, product_id, NULL, NULL,
        CASE
            WHEN product_id IS NULL THEN 'null_key'
            WHEN clean_products.product_id IS NULL THEN 'conflicting_rows'
        END
    FROM sent_products LEFT JOIN clean_products USING (load_no, product_id)
    UNION ALL SELECT 'raw_orders', load_no, order_id, NULL, NULL,
        CASE
            WHEN order_id IS NULL THEN 'null_key'
            WHEN clean_orders.order_id IS NULL THEN 'conflicting_rows'
        END
    FROM sent_orders LEFT JOIN clean_orders USING (load_no, order_id)
    UNION ALL SELECT 'raw_order_items', load_no, order_id, order_item_id, sent_amount,
        CASE
            WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
            WHEN clean_items.order_id IS NULL THEN 'conflicting_rows'
            WHEN clean_orders.order_id IS NULL THEN 'no_order'
            WHEN clean_customers.customer_id IS NULL THEN 'no_customer'
            WHEN clean_sellers.seller_id IS NULL THEN 'no_seller'
            WHEN clean_products.product_id IS NULL THEN 'no_product'
        END
    FROM (
        SELECT load_no, order_id, order_item_id, price + freight_value AS sent_amount
        FROM sent_items
    )
    LEFT JOIN clean_items USING (load_no, order_id, order_item_id)
    LEFT JOIN clean_orders USING (load_no, order_id)
    LEFT JOIN clean_customers USING (load_no, customer_id)
    LEFT JOIN clean_sellers USING (load_no, seller_id)
    LEFT JOIN clean_products USING (load_no, product_id)
    UNION ALL SELECT
        'raw_payments', load_no, order_id, payment_sequential, sent_payments.payment_value,
        CASE
            WHEN order_id IS NULL OR payment_sequential IS NULL THEN 'null_key'
            WHEN clean_payments.order_id IS NULL THEN 'conflicting_rows'
            WHEN clean_orders.order_id IS NULL THEN 'no_order'
        END
    FROM sent_payments
    LEFT JOIN clean_payments USING (load_no, order_id, payment_sequential)
    LEFT JOIN clean_orders USING (load_no, order_id)
),

-- Each stored row as it stands after every load that accepts its key.
date_states AS (
    SELECT
        load_no, date_id,
        year(date_id)::SMALLINT AS year, quarter(date_id)::SMALLINT AS quarter,
        month(date_id)::SMALLINT AS month, day(date_id)::SMALLINT AS day,
        week(date_id)::SMALLINT AS week, dayofweek(date_id)::SMALLINT AS dow
    FROM accepted_dates
),
customer_states AS (
    SELECT
        load_no, customer_id,
        last_value(customer_unique_id IGNORE NULLS) OVER so_far AS customer_unique_id,
        last_value(customer_zip_code_prefix IGNORE NULLS) OVER so_far AS zip_prefix,
        last_value(customer_city IGNORE NULLS) OVER so_far AS city,
        last_value(customer_state IGNORE NULLS) OVER so_far AS state
    FROM clean_customers
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY load_no)
),
seller_states AS (
    SELECT
        load_no, seller_id,
        last_value(seller_zip_code_prefix IGNORE NULLS) OVER so_far AS zip_prefix,
        last_value(seller_city IGNORE NULLS) OVER so_far AS city,
        last_value(seller_state IGNORE NULLS) OVER so_far AS state
    FROM clean_sellers
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY load_no)
),
product_states AS (
    SELECT
        load_no, product_id,
        last_value(product_category_name IGNORE NULLS) OVER so_far AS category_name,
        last_value(product_category_name_english IGNORE NULLS) OVER so_far AS category_name_en,
        last_value(product_weight_g IGNORE NULLS) OVER so_far AS weight_g,
        last_value(product_length_cm IGNORE NULLS) OVER so_far AS length_cm,
        last_value(product_height_cm IGNORE NULLS) OVER so_far AS height_cm,
        last_value(product_width_cm IGNORE NULLS) OVER so_far AS width_cm
    FROM clean_products
    WINDOW so_far AS (PARTITION BY product_id ORDER BY load_no)
),
item_states AS (
    SELECT
        load_no, order_id, order_item_id,
        first_value(customer_id) OVER so_far AS customer_id,
        first_value(seller_id) OVER so_far AS seller_id,
        first_value(product_id) OVER so_far AS product_id,
        first_value(purchase_date_id) OVER so_far AS purchase_date_id,
        first_value(approved_date_id) OVER so_far AS approved_date_id,
        first_value(shipping_limit_date_id) OVER so_far AS shipping_limit_date_id,
        delivered_customer_date_id,
        first_value(estimated_delivery_date_id) OVER so_far AS estimated_delivery_date_id,
        order_status, price, freight_value
    FROM accepted_items
    WINDOW so_far AS (PARTITION BY order_id, order_item_id ORDER BY load_no)
),
payment_states AS (
    SELECT
        load_no, order_id, payment_sequential, payment_type, payment_installments, payment_value,
        first_value(purchase_date_id) OVER so_far AS purchase_date_id
    FROM accepted_payments
    WINDOW so_far AS (PARTITION BY order_id, payment_sequential ORDER BY load_no)
),

-- The states of all six tables in one shape, with their keys and values as text.
all_states AS (
    SELECT
        'dim_date' AS table_name, load_no, date_id::VARCHAR AS id, NULL::INT AS position,
        '' AS content, NULL::DECIMAL(38, 2) AS amount, NULL::DATE AS purchase_date_id
    FROM date_states
    UNION ALL SELECT 'dim_customer', load_no, customer_id, NULL,
        row(customer_unique_id, zip_prefix, city, state)::VARCHAR, NULL, NULL
    FROM customer_states
    UNION ALL SELECT 'dim_seller', load_no, seller_id, NULL,
        row(zip_prefix, city, state)::VARCHAR, NULL, NULL
    FROM seller_states
    UNION ALL SELECT 'dim_product', load_no, product_id, NULL,
        row(category_name, category_name_en, weight_g, length_cm, height_cm, width_cm)::VARCHAR,
        NULL, NULL
    FROM product_states
    UNION ALL SELECT 'fact_order_item', load_no, order_id, order_item_id,
        row(delivered_customer_date_id, order_status, price, freight_value)::VARCHAR,
        price + freight_value, purchase_date_id
    FROM item_states
    UNION ALL SELECT 'fact_payment', load_no, order_id, payment_sequential,
        row(payment_type, payment_installments, payment_value)::VARCHAR,
        payment_value, purchase_date_id
    FROM payment_states
),
final_states AS (
    FROM all_states QUALIFY load_no = max(load_no) OVER (PARTITION BY table_name, id, position)
),
table_names AS (
    SELECT unnest([
        'dim_date', 'dim_customer', 'dim_seller', 'dim_product', 'fact_order_item', 'fact_payment'
    ]) AS table_name
)
