SELECT b.file_name, h.unit, b.line_no,
       b.fields[list_position(h.header, 'StartDate')] AS start_date,
       b.fields[list_position(h.header, 'EndDate')] AS end_date,
       b.fields[list_position(h.header, 'BatchID')] AS batch_id
FROM body b JOIN hdr h USING (file_name)
WHERE h.kind = 'batch_info' AND list_contains(h.header, 'StartDate') AND list_contains(h.header, 'EndDate')
  AND list_contains(h.header, 'BatchID')
