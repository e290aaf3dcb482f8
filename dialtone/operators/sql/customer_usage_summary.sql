-- Per customer: contracts held, and calls and seconds of 2022 across them.
WITH y AS (SELECT contract_id, count(*) AS n, sum(duration) AS s FROM calls
           WHERE phone_datetime >= TIMESTAMP '2022-01-01' AND phone_datetime < TIMESTAMP '2023-01-01'
           GROUP BY contract_id),
pc AS (SELECT ct.customer_id, count(*) AS contracts, sum(y.n) AS calls, sum(y.s) AS seconds
       FROM contracts ct LEFT JOIN y ON y.contract_id = ct.contract_id
       GROUP BY ct.customer_id)
SELECT cu.customer_id, cu.city_id,
       CAST(COALESCE(pc.contracts, 0) AS BIGINT) AS contracts,
       CAST(COALESCE(pc.calls, 0) AS BIGINT) AS calls,
       CAST(COALESCE(pc.seconds, 0) AS BIGINT) AS seconds
FROM customers cu LEFT JOIN pc ON pc.customer_id = cu.customer_id
