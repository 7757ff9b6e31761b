WITH amounts AS (
    SELECT load_no, 'raw_order_items.price' AS subject, price AS amount FROM sent_items
    UNION ALL SELECT load_no, 'raw_order_items.freight_value', freight_value FROM sent_items
    UNION ALL SELECT load_no, 'raw_payments.payment_value', payment_value FROM sent_payments
),
cells AS (
    SELECT
        load_no, subject,
        CASE
            WHEN abs(amount) < 1 THEN '0'
            ELSE if(amount < 0, '-1', '1') || repeat('0', strpos(abs(amount)::VARCHAR, '.') - 2)
        END AS value
    FROM amounts
    UNION ALL SELECT load_no, 'raw_customers.customer_state', customer_state FROM sent_customers
    UNION ALL SELECT load_no, 'raw_sellers.seller_state', seller_state FROM sent_sellers
    UNION ALL SELECT load_no, 'raw_products.product_category_name', product_category_name
    FROM sent_products
    UNION ALL SELECT load_no, 'raw_orders.order_status', order_status FROM sent_orders
    UNION ALL SELECT load_no, 'raw_payments.payment_type', payment_type FROM sent_payments
    UNION ALL SELECT load_no, 'raw_payments.payment_installments', payment_installments::VARCHAR
    FROM sent_payments
    UNION ALL SELECT load_no, 'raw_reviews.review_score', review_score::VARCHAR FROM sent_reviews
),
shares AS (
    SELECT
        load_no, subject, value, count(*) AS n,
        count(*)::DOUBLE * 100 / sum(count(*)) OVER (PARTITION BY load_no, subject) AS share
    FROM cells GROUP BY load_no, subject, value
),
rises AS (
    SELECT own.*, usual.share IS NULL AS is_new, own.share - coalesce(usual.share, 0) AS rise
    FROM shares AS own
    LEFT JOIN (FROM shares WHERE load_no = 0) AS usual
        ON own.subject = usual.subject AND own.value IS NOT DISTINCT FROM usual.value
    WHERE own.load_no > 0
)
SELECT
    export_date, subject, sum(n)::BIGINT AS row_count, sum(greatest(rise, 0)) AS moved_pct,
    count(*) FILTER (WHERE is_new) AS new_values,
    first(value ORDER BY rise DESC, value DESC NULLS LAST) AS rising_value,
    max(rise) AS rise_pct
FROM rises JOIN loads USING (load_no)
GROUP BY export_date, subject
