-- Per contract with calls in 2022: its busiest month and the smallest plan that covers it.
WITH m AS (SELECT contract_id, month(phone_datetime) AS month, COALESCE(sum(duration), 0) AS s FROM calls
           WHERE year(phone_datetime) = 2022 GROUP BY ALL),
b AS (SELECT contract_id, max(s) AS s FROM m GROUP BY contract_id)
SELECT ct.contract_id, ct.plan_id, CAST(b.s AS BIGINT) AS busiest_seconds,
       (SELECT p.plan_id FROM plans p WHERE p.minutes * 60 >= b.s
        ORDER BY p.minutes, p.plan_id LIMIT 1) AS recommended_plan_id
FROM contracts ct JOIN b USING (contract_id)
