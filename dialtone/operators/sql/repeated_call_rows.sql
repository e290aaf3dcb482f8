-- Calls rows stored at least twice, with their number of copies.
SELECT call_id, contract_id, phone_datetime, called_phone, duration, CAST(count(*) AS BIGINT) AS copies
FROM calls GROUP BY ALL HAVING count(*) >= 2
