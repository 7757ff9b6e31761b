SELECT table_name, count(load_no) AS row_count, sum(amount) AS amount
FROM table_names LEFT JOIN final_states USING (table_name)
GROUP BY table_name
