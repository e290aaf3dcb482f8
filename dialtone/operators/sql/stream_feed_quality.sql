-- Lines per arrival hour: received, repeated deliveries, and first deliveries by outcome.
WITH f AS (
  SELECT *, date_trunc('hour', received_at) AS hour,
         row_number() OVER (PARTITION BY batch_line ORDER BY received_at, batch_line) AS delivery
  FROM call_batch),
firsts AS (
  SELECT f.hour,
         CASE WHEN f.contract_id IS NULL OR f.phone_datetime IS NULL OR f.called_phone IS NULL OR f.duration IS NULL THEN 'not_null'
              WHEN f.duration <= 0 THEN 'range'
              WHEN length(f.called_phone) > 20 THEN 'length'
              WHEN ct.contract_id IS NULL THEN 'foreign_key'
              WHEN f.phone_datetime < CAST(ct.start_date AS TIMESTAMP) THEN 'before_start'
              WHEN f.phone_datetime >= CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP) THEN 'after_end'
              ELSE 'accepted' END AS outcome
  FROM f LEFT JOIN contracts ct ON ct.contract_id = f.contract_id
  WHERE f.delivery = 1)
SELECT hour, outcome, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT hour, 'received' AS outcome FROM f
  UNION ALL SELECT hour, 'repeated' FROM f WHERE delivery > 1
  UNION ALL SELECT hour, outcome FROM firsts)
GROUP BY hour, outcome
