-- Calls of a known contract made before its start day or after its end day.
SELECT DISTINCT cl.call_id, cl.contract_id, cl.phone_datetime,
       CASE WHEN cl.phone_datetime < CAST(ct.start_date AS TIMESTAMP) THEN 'before_start'
            ELSE 'after_end' END AS violation
FROM calls cl JOIN contracts ct ON ct.contract_id = cl.contract_id
WHERE cl.phone_datetime < CAST(ct.start_date AS TIMESTAMP)
   OR cl.phone_datetime >= CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP)
