-- Seconds per caller's city and month of 2022, to on-net numbers and to others.
WITH onnet AS (SELECT DISTINCT phone_number FROM contracts),
t AS (
  SELECT cu.city_id, CAST(month(cl.phone_datetime) AS INTEGER) AS month, cl.duration,
         cl.called_phone IN (SELECT phone_number FROM onnet) AS is_on
  FROM calls cl
  JOIN contracts ct ON ct.contract_id = cl.contract_id
  JOIN customers cu ON cu.customer_id = ct.customer_id
  WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01')
SELECT city_id, month,
       CAST(COALESCE(sum(CASE WHEN is_on THEN duration END), 0) AS BIGINT) AS onnet_seconds,
       CAST(COALESCE(sum(CASE WHEN is_on IS NOT TRUE THEN duration END), 0) AS BIGINT) AS offnet_seconds
FROM t GROUP BY ALL
