-- Mean 2022 call duration per caller's city for female and for male customers (2 decimals).
WITH traced AS (
  SELECT ci.city_id, lower(cu.gender) AS g, CAST(cl.duration AS HUGEINT) AS d
  FROM calls cl
  JOIN contracts ct ON ct.contract_id = cl.contract_id
  JOIN customers cu ON cu.customer_id = ct.customer_id
  JOIN cities ci ON ci.city_id = cu.city_id
  WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'),
agg AS (
  SELECT city_id,
         sum(CASE WHEN g = 'female' THEN d END) AS fs, count(CASE WHEN g = 'female' THEN d END) AS fn,
         sum(CASE WHEN g = 'male' THEN d END) AS ms, count(CASE WHEN g = 'male' THEN d END) AS mn
  FROM traced GROUP BY city_id)
SELECT city_id,
       CASE WHEN fn = 0 THEN 0.0 ELSE
         CAST(sign(fs) * ((2 * abs(fs) * 100 + fn) // (2 * fn)) AS DOUBLE) / 100 END AS avg_female,
       CASE WHEN mn = 0 THEN 0.0 ELSE
         CAST(sign(ms) * ((2 * abs(ms) * 100 + mn) // (2 * mn)) AS DOUBLE) / 100 END AS avg_male
FROM agg
ORDER BY city_id
