-- Contract and month-number pairs, all years pooled, over the plan's free minutes.
SELECT t.contract_id, t.month
FROM (SELECT contract_id, CAST(month(phone_datetime) AS INTEGER) AS month,
             sum(duration) AS total
      FROM calls GROUP BY ALL) t
JOIN contracts ct ON ct.contract_id = t.contract_id
JOIN plans p ON p.plan_id = ct.plan_id
WHERE p.minutes IS NOT NULL AND t.total > CAST(p.minutes AS BIGINT) * 60
