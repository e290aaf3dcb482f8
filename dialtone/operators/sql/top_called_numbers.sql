-- The on-net number called most in 2022; ties by number.
SELECT cl.called_phone, CAST(count(*) AS BIGINT) AS number_of_calls
FROM calls cl
JOIN contracts ct ON ct.phone_number = cl.called_phone
WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'
GROUP BY cl.called_phone
ORDER BY number_of_calls DESC, cl.called_phone
LIMIT 1
