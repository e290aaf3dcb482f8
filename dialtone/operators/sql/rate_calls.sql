-- Every call's seconds, split into those that the plan's free minutes of the month covered
-- and those beyond.
WITH a AS (SELECT ct.contract_id, greatest(p.minutes, 0) * 60 AS allowance
           FROM contracts ct JOIN plans p USING (plan_id) WHERE p.minutes IS NOT NULL),
c AS (SELECT calls.*, greatest(COALESCE(duration, 0), 0) AS s FROM calls),
u AS (SELECT c.*, COALESCE(sum(s) OVER (
        PARTITION BY contract_id, date_trunc('month', phone_datetime)
        ORDER BY phone_datetime NULLS FIRST, call_id NULLS FIRST, duration NULLS FIRST, called_phone NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used FROM c),
f AS (SELECT u.*, CASE WHEN allowance IS NOT NULL THEN least(s, greatest(allowance - used, 0)) END AS free
      FROM u LEFT JOIN a USING (contract_id))
SELECT call_id, contract_id, phone_datetime, called_phone, duration,
       CAST(free AS BIGINT) AS free_seconds, CAST(s - free AS BIGINT) AS excess_seconds
FROM f
