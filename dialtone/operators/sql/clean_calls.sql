-- Distinct calls rows passing every rule, with no call_id shared by another distinct row.
WITH d AS (SELECT DISTINCT call_id, contract_id, phone_datetime, called_phone, duration FROM calls),
shared AS (SELECT call_id FROM d GROUP BY call_id HAVING count(*) > 1)
SELECT d.* FROM d JOIN contracts ct ON ct.contract_id = d.contract_id
WHERE d.call_id IS NOT NULL AND d.phone_datetime IS NOT NULL AND d.called_phone IS NOT NULL
  AND d.duration IS NOT NULL AND d.duration > 0 AND length(d.called_phone) <= 20
  AND d.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
  AND d.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)
  AND d.call_id NOT IN (SELECT call_id FROM shared)
