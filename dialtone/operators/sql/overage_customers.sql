-- Customers of cities above 20000 people with a 2022 contract-month over the free minutes.
WITH u AS (
  SELECT contract_id, month(phone_datetime) AS month, sum(duration) AS s
  FROM calls
  WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL),
over AS (
  SELECT ct.customer_id, count(*) AS over_months
  FROM u JOIN contracts ct ON ct.contract_id = u.contract_id
  JOIN plans p ON p.plan_id = ct.plan_id
  WHERE p.minutes IS NOT NULL AND u.s > CAST(p.minutes AS BIGINT) * 60
  GROUP BY ct.customer_id)
SELECT cu.customer_id, cu.first_name, cu.last_name, cu.city_id, CAST(o.over_months AS BIGINT) AS over_months
FROM customers cu
JOIN over o ON o.customer_id = cu.customer_id
WHERE cu.city_id IN (SELECT city_id FROM cities WHERE population > 20000)
