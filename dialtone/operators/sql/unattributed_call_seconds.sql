-- 2022 calls reaching no city, by the first broken link.
WITH y AS (SELECT * FROM calls
           WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'),
t AS (
  SELECT y.duration,
         CASE WHEN ct.contract_id IS NULL THEN 'unknown_contract'
              WHEN cu.customer_id IS NULL THEN 'unknown_customer'
              WHEN ci.city_id IS NULL THEN 'unknown_city' END AS reason
  FROM y
  LEFT JOIN contracts ct ON ct.contract_id = y.contract_id
  LEFT JOIN customers cu ON cu.customer_id = ct.customer_id
  LEFT JOIN cities ci ON ci.city_id = cu.city_id)
SELECT reason, CAST(count(*) AS BIGINT) AS calls, CAST(sum(duration) AS BIGINT) AS seconds
FROM t WHERE reason IS NOT NULL GROUP BY reason
