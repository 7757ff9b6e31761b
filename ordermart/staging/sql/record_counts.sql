SELECT
    target_table,
    count(*) - count(reason) AS staged_rows,
    count(reason) AS quarantined_rows,
    sum(if(reason IS NULL, len(fields) - list_count(fields), 0))::BIGINT AS null_values
FROM checked_records
GROUP BY target_table
