SELECT * EXCLUDE (fields) FROM checked_records WHERE reason IS NOT NULL
