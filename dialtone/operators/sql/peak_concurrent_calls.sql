-- Per contract: the most calls in progress at one moment and the first such moment.
WITH c AS (SELECT DISTINCT call_id, contract_id, phone_datetime, called_phone, duration
           FROM calls WHERE duration > 0),
e AS (SELECT contract_id, phone_datetime AS t, 1 AS d FROM c
      UNION ALL SELECT contract_id, phone_datetime + to_seconds(duration), -1 FROM c),
r AS (SELECT contract_id, t, sum(sum(d)) OVER (PARTITION BY contract_id ORDER BY t) AS n FROM e GROUP BY contract_id, t)
SELECT contract_id, CAST(max(n) AS BIGINT) AS peak_calls, arg_min(t, (-n, t)) AS peak_at FROM r GROUP BY contract_id
