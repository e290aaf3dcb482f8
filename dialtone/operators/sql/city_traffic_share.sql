-- Every city's share of 2022 seconds (total over all calls) and of population, 4 decimals.
WITH y AS (
  SELECT * FROM calls
  WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'),
tot AS (SELECT CAST(sum(duration) AS HUGEINT) AS t FROM y),
pop AS (SELECT CAST(sum(population) AS HUGEINT) AS p FROM cities),
cs AS (
  SELECT cu.city_id, CAST(sum(y.duration) AS HUGEINT) AS s
  FROM y JOIN contracts ct ON ct.contract_id = y.contract_id
  JOIN customers cu ON cu.customer_id = ct.customer_id
  GROUP BY cu.city_id)
SELECT ci.city_id,
       CASE WHEN tot.t IS NULL OR tot.t = 0 THEN NULL ELSE
         CAST(sign(COALESCE(cs.s, 0)) * sign(tot.t)
              * ((2 * abs(COALESCE(cs.s, 0)) * 10000 + abs(tot.t)) // (2 * abs(tot.t))) AS DOUBLE) / 10000
       END AS duration_ratio,
       CASE WHEN pop.p IS NULL OR pop.p = 0 THEN NULL ELSE
         CAST(sign(ci.population) * ((2 * abs(CAST(ci.population AS HUGEINT)) * 10000 + pop.p) // (2 * pop.p)) AS DOUBLE) / 10000
       END AS population_ratio
FROM cities ci
LEFT JOIN cs ON cs.city_id = ci.city_id
CROSS JOIN tot CROSS JOIN pop
ORDER BY ci.city_id
