-- Distinct feed lines per called number (as stored) and call day.
WITH b AS (SELECT DISTINCT ON (batch_line) * FROM call_batch)
SELECT called_phone, CAST(phone_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS calls
FROM b WHERE called_phone IS NOT NULL AND phone_datetime IS NOT NULL
GROUP BY ALL
