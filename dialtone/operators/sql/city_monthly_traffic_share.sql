-- Each city's share of each 2022 month's seconds (month totals include calls reaching no city).
WITH months AS (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month),
y AS (SELECT *, CAST(month(phone_datetime) AS INTEGER) AS month FROM calls
      WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'),
mt AS (SELECT month, CAST(sum(duration) AS HUGEINT) AS t FROM y GROUP BY month),
cs AS (SELECT cu.city_id, y.month, CAST(sum(y.duration) AS HUGEINT) AS s
       FROM y JOIN contracts ct ON ct.contract_id = y.contract_id
       JOIN customers cu ON cu.customer_id = ct.customer_id
       GROUP BY ALL)
SELECT ci.city_id, m.month,
       CASE WHEN mt.t IS NULL OR mt.t = 0 THEN NULL ELSE
         CAST(sign(COALESCE(cs.s, 0)) * sign(mt.t)
              * ((2 * abs(COALESCE(cs.s, 0)) * 10000 + abs(mt.t)) // (2 * abs(mt.t))) AS DOUBLE) / 10000
       END AS duration_ratio
FROM cities ci CROSS JOIN months m
LEFT JOIN cs ON cs.city_id = ci.city_id AND cs.month = m.month
LEFT JOIN mt ON mt.month = m.month
