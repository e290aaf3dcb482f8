-- Seconds per month of 2022 against 2021 with the percentage change (2 decimals, half away from zero).
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
t AS (
  SELECT CAST(month(phone_datetime) AS INTEGER) AS month,
         CAST(COALESCE(sum(CASE WHEN year(phone_datetime) = 2022 THEN duration END), 0) AS HUGEINT) AS cur,
         CAST(COALESCE(sum(CASE WHEN year(phone_datetime) = 2021 THEN duration END), 0) AS HUGEINT) AS base
  FROM calls
  WHERE phone_datetime >= TIMESTAMP '2021-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL),
g AS (SELECT m.month, COALESCE(t.cur, 0) AS cur, COALESCE(t.base, 0) AS base
      FROM months m LEFT JOIN t ON t.month = m.month)
SELECT month, CAST(cur AS BIGINT) AS total_current, CAST(base AS BIGINT) AS total_base,
       CASE WHEN base = 0 AND cur = 0 THEN 0.0
            WHEN base = 0 THEN 100.0
            WHEN cur = 0 THEN -100.0
            ELSE CAST(sign(cur - base) * sign(base)
                      * ((2 * abs(100 * (cur - base)) * 100 + abs(base)) // (2 * abs(base))) AS DOUBLE) / 100
       END AS percentage_change
FROM g
ORDER BY month
