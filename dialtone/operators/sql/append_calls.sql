-- Accepted feed lines (one per batch_line) numbered after the largest call id.
WITH b AS (SELECT DISTINCT ON (batch_line) * FROM call_batch),
ok AS (
  SELECT b.* FROM b JOIN contracts ct ON ct.contract_id = b.contract_id
  WHERE b.phone_datetime IS NOT NULL AND b.called_phone IS NOT NULL AND b.duration IS NOT NULL
    AND b.duration > 0 AND length(b.called_phone) <= 20
    AND b.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
    AND b.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP))
SELECT CAST((SELECT COALESCE(max(call_id), 0) FROM calls) + row_number() OVER (ORDER BY batch_line) AS BIGINT) AS call_id,
       batch_line, contract_id, phone_datetime, called_phone, duration
FROM ok
