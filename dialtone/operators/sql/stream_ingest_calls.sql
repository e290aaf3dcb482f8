-- Accepted feed lines, one per batch_line, values unchanged.
WITH b AS (SELECT DISTINCT ON (batch_line) * FROM call_batch)
SELECT b.batch_line, b.contract_id, b.phone_datetime, b.called_phone, b.duration
FROM b JOIN contracts ct ON ct.contract_id = b.contract_id
WHERE b.phone_datetime IS NOT NULL AND b.called_phone IS NOT NULL AND b.duration IS NOT NULL
  AND b.duration > 0 AND length(b.called_phone) <= 20
  AND b.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
  AND b.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)
