-- Seconds called in 2022 per plan_id of the calling contract.
SELECT ct.plan_id, CAST(sum(cl.duration) AS BIGINT) AS total_duration
FROM calls cl
JOIN contracts ct ON ct.contract_id = cl.contract_id
WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'
GROUP BY ct.plan_id
ORDER BY ct.plan_id
