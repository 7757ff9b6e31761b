SELECT * EXCLUDE (load_no, export_date), export_date AS added_on
FROM date_states JOIN loads USING (load_no)
QUALIFY load_no = min(load_no) OVER (PARTITION BY date_id)
