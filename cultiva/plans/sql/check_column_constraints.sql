SELECT 'batch_info' AS table_name, id AS row_id, 'batch_id_too_long' AS rule, batch_id AS detail
FROM batch_info WHERE length(batch_id) > 10
UNION ALL
SELECT 'readings', NULL::BIGINT, 'reading_missing', NULL::VARCHAR FROM readings WHERE ts IS NULL OR value IS NULL
