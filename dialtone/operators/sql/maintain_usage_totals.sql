-- A full recount of the calls stored after deletes, call edits and the feed load.
WITH gone AS (SELECT key FROM delete_requests WHERE table_name = 'contracts'),
ct AS (SELECT * FROM contracts WHERE contract_id NOT IN (FROM gone)),
c AS (SELECT * FROM calls WHERE contract_id NOT IN (FROM gone)),
lines AS (
  SELECT 'edit' AS kind, call_id AS id, contract_id, phone_datetime, called_phone, duration, changed_at
  FROM call_changes WHERE call_id IN (SELECT call_id FROM c)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (batch_line) 'load', batch_line, contract_id, phone_datetime, called_phone,
                        duration, NULL::TIMESTAMP FROM call_batch)),
ok AS (
  SELECT l.* FROM lines l JOIN ct USING (contract_id)
  WHERE l.phone_datetime IS NOT NULL AND l.called_phone IS NOT NULL AND l.duration > 0
    AND length(l.called_phone) <= 20 AND l.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
    AND l.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)),
edit AS (
  SELECT * FROM ok WHERE kind = 'edit'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, contract_id DESC, phone_datetime DESC,
                             called_phone DESC, duration DESC) = 1),
stored AS (
  SELECT COALESCE(e.contract_id, c.contract_id) AS contract_id,
         COALESCE(e.phone_datetime, c.phone_datetime) AS phone_datetime, COALESCE(e.duration, c.duration) AS duration
  FROM c LEFT JOIN edit e ON e.id = c.call_id
  UNION ALL SELECT contract_id, phone_datetime, duration FROM ok WHERE kind = 'load')
SELECT contract_id, CAST(year(phone_datetime) AS INT) AS year, CAST(month(phone_datetime) AS INT) AS month,
       count(*) AS call_count, CAST(sum(duration) AS BIGINT) AS total_duration
FROM stored GROUP BY ALL
