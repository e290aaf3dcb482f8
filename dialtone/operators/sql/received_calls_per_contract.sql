-- Per contract: calls made and calls received on its number in 2022.
WITH y AS (SELECT * FROM calls
           WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'),
m AS (SELECT contract_id, count(*) AS n FROM y GROUP BY contract_id),
r AS (SELECT called_phone, count(*) AS n FROM y WHERE called_phone IS NOT NULL GROUP BY called_phone)
SELECT ct.contract_id, CAST(COALESCE(m.n, 0) AS BIGINT) AS made, CAST(COALESCE(r.n, 0) AS BIGINT) AS received
FROM contracts ct
LEFT JOIN m ON m.contract_id = ct.contract_id
LEFT JOIN r ON r.called_phone = ct.phone_number
