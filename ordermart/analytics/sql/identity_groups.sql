WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, nullif(customer_unique_id, '') AS person
    FROM sent_customers WHERE customer_id IS NOT NULL
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT reach.customer_id, onward.customer_id
    FROM reach
    JOIN links AS held ON held.customer_id = reached
    JOIN links AS onward ON onward.person = held.person
)
SELECT
    reach.customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
    count(DISTINCT person) AS person_ids
FROM reach JOIN links ON links.customer_id = reached
GROUP BY reach.customer_id
