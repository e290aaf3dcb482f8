-- Seconds per plan and month of 2022 against 2021 with the percentage change.
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
t AS (
  SELECT ct.plan_id, CAST(month(cl.phone_datetime) AS INTEGER) AS month,
         CAST(COALESCE(sum(CASE WHEN year(cl.phone_datetime) = 2022 THEN cl.duration END), 0) AS HUGEINT) AS cur,
         CAST(COALESCE(sum(CASE WHEN year(cl.phone_datetime) = 2021 THEN cl.duration END), 0) AS HUGEINT) AS base
  FROM calls cl JOIN contracts ct ON ct.contract_id = cl.contract_id
  WHERE cl.phone_datetime >= TIMESTAMP '2021-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL),
g AS (SELECT p.plan_id, m.month, COALESCE(t.cur, 0) AS cur, COALESCE(t.base, 0) AS base
      FROM plans p CROSS JOIN months m
      LEFT JOIN t ON t.plan_id = p.plan_id AND t.month = m.month)
SELECT plan_id, month, CAST(cur AS BIGINT) AS total_current, CAST(base AS BIGINT) AS total_base,
       CASE WHEN base = 0 AND cur = 0 THEN 0.0
            WHEN base = 0 THEN 100.0
            WHEN cur = 0 THEN -100.0
            ELSE CAST(sign(cur - base) * sign(base)
                      * ((2 * abs(100 * (cur - base)) * 100 + abs(base)) // (2 * abs(base))) AS DOUBLE) / 100
       END AS percentage_change
FROM g
