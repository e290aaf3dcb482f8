-- Per customer: first and last call, months with calls and seconds over all contracts.
SELECT cu.customer_id, min(c.phone_datetime) AS first_call, max(c.phone_datetime) AS last_call,
       count(DISTINCT date_trunc('month', c.phone_datetime)) AS active_months,
       CAST(COALESCE(sum(c.duration), 0) AS BIGINT) AS total_seconds
FROM customers cu
LEFT JOIN contracts ct ON ct.customer_id = cu.customer_id
LEFT JOIN calls c ON c.contract_id = ct.contract_id
GROUP BY cu.customer_id
