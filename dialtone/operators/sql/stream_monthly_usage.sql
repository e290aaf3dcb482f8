-- Calls and seconds of accepted feed lines per contract and calendar month of the call.
WITH b AS (SELECT DISTINCT ON (batch_line) * FROM call_batch),
ok AS (
  SELECT b.* FROM b JOIN contracts ct ON ct.contract_id = b.contract_id
  WHERE b.phone_datetime IS NOT NULL AND b.called_phone IS NOT NULL AND b.duration IS NOT NULL
    AND b.duration > 0 AND length(b.called_phone) <= 20
    AND b.phone_datetime >= CAST(ct.start_date AS TIMESTAMP)
    AND b.phone_datetime < CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP))
SELECT contract_id, CAST(year(phone_datetime) AS INTEGER) AS year, CAST(month(phone_datetime) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS call_count, CAST(sum(duration) AS BIGINT) AS total_duration
FROM ok GROUP BY ALL
