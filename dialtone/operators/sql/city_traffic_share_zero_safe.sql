-- Every city's share of 2022 seconds (total over cities only) and of population, 6 decimals, 0.0 when empty.
WITH y AS (
  SELECT * FROM calls
  WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'),
cs AS (
  SELECT cu.city_id, CAST(sum(y.duration) AS HUGEINT) AS s
  FROM y JOIN contracts ct ON ct.contract_id = y.contract_id
  JOIN customers cu ON cu.customer_id = ct.customer_id
  GROUP BY cu.city_id),
per_city AS (
  SELECT ci.city_id, CAST(ci.population AS HUGEINT) AS population, COALESCE(cs.s, 0) AS s
  FROM cities ci LEFT JOIN cs ON cs.city_id = ci.city_id),
tot AS (SELECT sum(s) AS t, sum(population) AS p FROM per_city)
SELECT city_id,
       CASE WHEN tot.t = 0 THEN 0.0 ELSE
         CAST(sign(s) * sign(tot.t) * ((2 * abs(s) * 1000000 + abs(tot.t)) // (2 * abs(tot.t))) AS DOUBLE) / 1000000
       END AS duration_ratio,
       CASE WHEN tot.p = 0 THEN 0.0 ELSE
         CAST(sign(population) * ((2 * abs(population) * 1000000 + tot.p) // (2 * tot.p)) AS DOUBLE) / 1000000
       END AS population_ratio
FROM per_city CROSS JOIN tot
ORDER BY city_id
