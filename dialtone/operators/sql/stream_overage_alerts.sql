-- First accepted line, in arrival order, after which a contract-month's seconds exceed the free minutes.
WITH b AS (SELECT DISTINCT ON (batch_line) * FROM call_batch),
ok AS (
  SELECT b.*, CAST(p.minutes AS BIGINT) * 60 AS allowance
  FROM b JOIN contracts ct ON ct.contract_id = b.contract_id
  JOIN plans p ON p.plan_id = ct.plan_id
  WHERE b.phone_datetime IS NOT NULL AND b.called_phone IS NOT NULL AND b.duration IS NOT NULL
    AND b.duration > 0 AND length(b.called_phone) <= 20 AND p.minutes IS NOT NULL
    AND b.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
    AND b.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)),
run AS (
  SELECT contract_id, CAST(year(phone_datetime) AS INTEGER) AS year, CAST(month(phone_datetime) AS INTEGER) AS month,
         batch_line, received_at, allowance,
         sum(duration) OVER (PARTITION BY contract_id, year(phone_datetime), month(phone_datetime)
                             ORDER BY received_at, batch_line ROWS UNBOUNDED PRECEDING) AS running
  FROM ok),
crossing AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id, year, month ORDER BY received_at, batch_line) AS r
  FROM run WHERE running > allowance)
SELECT contract_id, year, month, batch_line AS alert_line, CAST(running AS BIGINT) AS seconds_at_alert
FROM crossing WHERE r = 1
