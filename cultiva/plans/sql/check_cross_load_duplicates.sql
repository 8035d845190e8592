WITH ok AS (SELECT * FROM coerced WHERE ts IS NOT NULL AND value IS NOT NULL),
stored AS (SELECT DISTINCT unit, sensor, ts, true AS hit FROM readings),
c AS (SELECT ok.*, s.hit, count(*) OVER (PARTITION BY ok.unit, ok.sensor, ok.ts) AS n
      FROM ok LEFT JOIN stored s USING (unit, sensor, ts))
SELECT file_name, line_no, unit, sensor, ts, CASE WHEN hit THEN 'in_store' ELSE 'in_load' END AS reason
FROM c WHERE hit OR n > 1
