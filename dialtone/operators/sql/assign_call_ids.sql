-- Each distinct feed line numbered after the largest call id, in batch_line order.
SELECT batch_line,
       CAST((SELECT COALESCE(max(call_id), 0) FROM calls) + row_number() OVER (ORDER BY batch_line) AS BIGINT) AS call_id
FROM (SELECT DISTINCT batch_line FROM call_batch)
