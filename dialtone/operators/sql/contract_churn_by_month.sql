-- Contracts starting and ending per plan and month of 2022, with the net change.
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
s AS (SELECT plan_id, CAST(month(start_date) AS INTEGER) AS month, count(*) AS n
      FROM contracts WHERE year(start_date) = 2022 GROUP BY ALL),
e AS (SELECT plan_id, CAST(month(end_date) AS INTEGER) AS month, count(*) AS n
      FROM contracts WHERE year(end_date) = 2022 GROUP BY ALL)
SELECT p.plan_id, m.month, CAST(COALESCE(s.n, 0) AS BIGINT) AS started,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS ended,
       CAST(COALESCE(s.n, 0) - COALESCE(e.n, 0) AS BIGINT) AS net
FROM plans p CROSS JOIN months m
LEFT JOIN s ON s.plan_id = p.plan_id AND s.month = m.month
LEFT JOIN e ON e.plan_id = p.plan_id AND e.month = m.month
