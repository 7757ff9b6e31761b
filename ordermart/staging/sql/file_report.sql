WITH files AS (
    SELECT
        target_table, file_name,
        count(record_id) AS data_records,
        count(reason) AS malformed_records,
        coalesce(flatten(list(fields)), []) AS cells
    FROM (SELECT DISTINCT target_table, file_name FROM csv_records)
    JOIN layouts USING (target_table)
    LEFT JOIN checked_records USING (target_table, file_name)
    GROUP BY target_table, file_name
)
SELECT
    * EXCLUDE (cells),
    if(malformed_records = 0, 'loaded', 'rejected') AS status,
    if(status = 'loaded', data_records, 0) AS staged_rows,
    if(status = 'loaded', len([cell FOR cell IN cells IF cell IS NULL]), 0) AS null_values,
    if(status = 'loaded', len([cell FOR cell IN cells IF cell = '']), 0) AS empty_strings
FROM files
