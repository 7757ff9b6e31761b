WITH periods AS (
    SELECT
        table_name, load_no AS since, lead(load_no) OVER history AS until,
        content, lag(content) OVER history AS former
    FROM all_states
    WINDOW history AS (PARTITION BY table_name, id, position ORDER BY load_no)
)
SELECT
    export_date, table_names.table_name,
    count(*) FILTER (since = load_no AND former IS NULL) AS inserted,
    count(*) FILTER (since = load_no AND former <> content) AS updated,
    count(*) FILTER (since = load_no AND former = content) AS unchanged,
    count(*) FILTER (since < load_no) AS retained,
    count(since) AS row_count
FROM loads
JOIN table_names ON load_no > 0
LEFT JOIN periods
    ON periods.table_name = table_names.table_name
    AND since <= load_no AND (until IS NULL OR load_no < until)
GROUP BY ALL
