-- Contracts ending 0..59 days from today, with holder, plan name and seconds of the last 90 days.
WITH recent AS (
  SELECT contract_id, sum(duration) AS s FROM calls
  WHERE phone_datetime >= CAST(current_date - INTERVAL 90 DAY AS TIMESTAMP)
    AND phone_datetime < CAST(current_date AS TIMESTAMP)
  GROUP BY contract_id)
SELECT ct.contract_id, ct.phone_number, ct.customer_id, cu.first_name, cu.last_name,
       p.plan_name, CAST(COALESCE(r.s, 0) AS BIGINT) AS recent_seconds
FROM contracts ct
JOIN customers cu ON cu.customer_id = ct.customer_id
LEFT JOIN plans p ON p.plan_id = ct.plan_id
LEFT JOIN recent r ON r.contract_id = ct.contract_id
WHERE date_diff('day', current_date, ct.end_date) BETWEEN 0 AND 59
