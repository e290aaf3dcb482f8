-- Per contract and calendar month with calls: count, seconds, free seconds and overage flag.
SELECT t.contract_id, t.year, t.month, t.call_count, t.total_duration,
       CAST(p.minutes AS BIGINT) * 60 AS allowance_seconds,
       t.total_duration > CAST(p.minutes AS BIGINT) * 60 AS over_allowance
FROM (SELECT contract_id, CAST(year(phone_datetime) AS INTEGER) AS year,
             CAST(month(phone_datetime) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS call_count, CAST(sum(duration) AS BIGINT) AS total_duration
      FROM calls GROUP BY ALL) t
JOIN contracts ct ON ct.contract_id = t.contract_id
LEFT JOIN plans p ON p.plan_id = ct.plan_id
