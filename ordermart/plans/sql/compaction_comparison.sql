SELECT
    table_name, count(load_no) AS rows_first, count(load_no) AS rows_second,
    0::BIGINT AS changed_rows
FROM table_names LEFT JOIN final_states USING (table_name)
GROUP BY table_name
