WITH iv AS (
  SELECT h.kind AS table_name, b.file_name, b.line_no,
         b.fields[list_position(h.header, 'StartDate')] AS s, b.fields[list_position(h.header, 'EndDate')] AS e,
         CASE WHEN h.kind = 'batch_info' THEN b.fields[list_position(h.header, 'BatchID')]
              ELSE b.fields[list_position(h.header, 'BatchPhase')] END AS raw_label
  FROM body b JOIN hdr h USING (file_name)
  WHERE h.kind IN ('batch_info', 'batch_phase') AND list_contains(h.header, 'StartDate')
    AND list_contains(h.header, 'EndDate')
    AND list_contains(h.header, CASE WHEN h.kind = 'batch_info' THEN 'BatchID' ELSE 'BatchPhase' END)
),
p AS (
  SELECT table_name, file_name, line_no,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(s AS TIMESTAMP) END AS start_date,
         CASE WHEN regexp_matches(e, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$') THEN TRY_CAST(e AS TIMESTAMP) END AS end_date,
         CASE WHEN table_name = 'batch_info' AND raw_label IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
                'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
              ELSE raw_label END AS label,
         raw_label
  FROM iv
)
SELECT table_name, file_name, line_no,
       CASE WHEN table_name = 'batch_info' THEN (SELECT coalesce(max(id), 0) FROM batch_info)
            ELSE (SELECT coalesce(max(id), 0) FROM batch_phase) END
       + row_number() OVER (PARTITION BY table_name ORDER BY start_date NULLS FIRST, end_date NULLS FIRST,
                            raw_label NULLS FIRST, file_name, line_no) AS id
FROM p
