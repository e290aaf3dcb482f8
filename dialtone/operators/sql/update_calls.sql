-- Calls after applying each call's latest valid edit.
WITH e AS (SELECT DISTINCT * FROM call_changes),
ok AS (
  SELECT e.* FROM e JOIN contracts ct ON ct.contract_id = e.contract_id
  WHERE e.call_id IN (SELECT call_id FROM calls)
    AND e.phone_datetime IS NOT NULL AND e.called_phone IS NOT NULL AND e.duration IS NOT NULL
    AND e.duration > 0 AND length(e.called_phone) <= 20
    AND e.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
    AND e.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)),
last AS (
  SELECT * FROM (
    SELECT ok.*, row_number() OVER (PARTITION BY call_id
             ORDER BY changed_at DESC, contract_id DESC, phone_datetime DESC, called_phone DESC, duration DESC) AS r
    FROM ok) WHERE r = 1)
SELECT c.call_id,
       CASE WHEN l.call_id IS NULL THEN c.contract_id ELSE l.contract_id END AS contract_id,
       CASE WHEN l.call_id IS NULL THEN c.phone_datetime ELSE l.phone_datetime END AS phone_datetime,
       CASE WHEN l.call_id IS NULL THEN c.called_phone ELSE l.called_phone END AS called_phone,
       CASE WHEN l.call_id IS NULL THEN c.duration ELSE l.duration END AS duration
FROM calls c LEFT JOIN last l ON l.call_id = c.call_id
