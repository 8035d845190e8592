WITH landed AS (
  SELECT b.file_name, h.unit, b.line_no, b.fields[list_position(h.header, 'BatchID')] AS batch_id
  FROM body b JOIN hdr h USING (file_name)
  WHERE h.kind = 'batch_info' AND list_contains(h.header, 'StartDate') AND list_contains(h.header, 'EndDate')
    AND list_contains(h.header, 'BatchID')
),
u AS (
  SELECT 'stored' AS source, id, NULL::VARCHAR AS file_name, NULL::INTEGER AS line_no, unit, batch_id FROM batch_info
  UNION ALL
  SELECT 'landed', NULL::BIGINT, file_name, line_no, unit, batch_id FROM landed
)
SELECT source, id, file_name, line_no, unit,
       CASE WHEN batch_id IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                              'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
            ELSE batch_id END AS batch_id
FROM u
