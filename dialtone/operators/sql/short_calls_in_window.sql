-- Short morning calls of June 2022: date range half-open, time band closed, duration strict.
SELECT call_id
FROM calls
WHERE phone_datetime >= TIMESTAMP '2022-06-01 00:00:00'
  AND phone_datetime <  TIMESTAMP '2022-07-01 00:00:00'
  AND CAST(phone_datetime AS TIME) BETWEEN TIME '08:00:00' AND TIME '10:00:00'
  AND duration < 30
