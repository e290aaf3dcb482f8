-- Plans named 'Freedom...' (case and accents ignored): distinct customers and 2022 seconds.
WITH p AS (SELECT plan_id, plan_name FROM plans
           WHERE starts_with(lower(strip_accents(plan_name)), 'freedom')),
y AS (SELECT contract_id, sum(duration) AS s FROM calls
      WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'
      GROUP BY contract_id),
agg AS (SELECT ct.plan_id, count(DISTINCT ct.customer_id) AS customers, sum(y.s) AS total
        FROM contracts ct LEFT JOIN y ON y.contract_id = ct.contract_id
        WHERE ct.plan_id IN (SELECT plan_id FROM p)
        GROUP BY ct.plan_id)
SELECT p.plan_id, p.plan_name, CAST(COALESCE(agg.customers, 0) AS BIGINT) AS customers,
       CAST(COALESCE(agg.total, 0) AS BIGINT) AS total_duration
FROM p LEFT JOIN agg ON agg.plan_id = p.plan_id
