SELECT id, unit, start_date, end_date, batch_phase,
       CASE WHEN start_date IS NULL THEN 'null_start' ELSE 'no_batch' END AS reason
FROM batch_phase WHERE id NOT IN (SELECT phase_row_id FROM matches)
