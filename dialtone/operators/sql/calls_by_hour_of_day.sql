-- Calls and seconds of 2022 per plan of the calling contract and hour of day.
SELECT ct.plan_id, CAST(hour(cl.phone_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS calls, CAST(COALESCE(sum(cl.duration), 0) AS BIGINT) AS seconds
FROM calls cl JOIN contracts ct ON ct.contract_id = cl.contract_id
WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'
GROUP BY ALL
