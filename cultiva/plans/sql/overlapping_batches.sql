WITH b AS (SELECT * FROM batch_info WHERE start_date <= end_date)
SELECT a.unit, a.id AS id_a, c.id AS id_b,
       (epoch_us(least(a.end_date, c.end_date)) - epoch_us(greatest(a.start_date, c.start_date))) // 1000000
         AS overlap_seconds,
       a.start_date = c.start_date AND a.end_date = c.end_date AND a.batch_id IS NOT DISTINCT FROM c.batch_id AS same_row
FROM b a JOIN b c ON a.unit = c.unit AND a.id < c.id AND a.start_date < c.end_date AND c.start_date < a.end_date
