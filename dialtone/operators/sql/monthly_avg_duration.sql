-- Mean duration per contract and month of 2022, twelve rows per contract, 4 decimals half away from zero.
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
usage AS (
  SELECT contract_id, CAST(month(phone_datetime) AS INTEGER) AS month,
         CAST(sum(duration) AS HUGEINT) AS s, CAST(count(duration) AS HUGEINT) AS n
  FROM calls
  WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL)
SELECT ct.contract_id, m.month,
       COALESCE(CASE WHEN u.n > 0 THEN
         CAST(sign(u.s) * ((2 * abs(u.s) * 10000 + u.n) // (2 * u.n)) AS DOUBLE) / 10000 END, 0.0)
         AS avg_duration
FROM contracts ct CROSS JOIN months m
LEFT JOIN usage u ON u.contract_id = ct.contract_id AND u.month = m.month
