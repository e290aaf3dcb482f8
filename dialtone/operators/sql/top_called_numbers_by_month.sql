-- The three most-called on-net numbers of each month of 2022.
WITH c AS (
  SELECT CAST(month(cl.phone_datetime) AS INTEGER) AS month, cl.called_phone,
         CAST(count(*) AS BIGINT) AS number_of_calls
  FROM calls cl JOIN contracts ct ON ct.phone_number = cl.called_phone
  WHERE cl.phone_datetime >= TIMESTAMP '2022-01-01' AND cl.phone_datetime < TIMESTAMP '2023-01-01'
  GROUP BY ALL),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY number_of_calls DESC, called_phone) AS INTEGER) AS rank,
             called_phone, number_of_calls FROM c)
SELECT month, rank, called_phone, number_of_calls FROM r WHERE rank <= 3
