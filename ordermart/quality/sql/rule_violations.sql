SELECT metric AS rule, entity_id, count(*) AS failing_rows
FROM verdicts JOIN metric_names USING (metric)
WHERE load_no = 0 AND passes IS NOT TRUE
    AND dimension IN ('validity', 'consistency') AND metric <> 'sum(payments)≈sum(items)'
GROUP BY ALL
