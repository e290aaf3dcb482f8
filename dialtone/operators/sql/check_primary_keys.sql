-- Key values held by two or more rows, and NULL keys, with their row counts.
SELECT * FROM (
  SELECT 'cities' AS table_name, city_id AS key_value, CAST(count(*) AS BIGINT) AS rows FROM cities GROUP BY city_id
  UNION ALL SELECT 'plans', plan_id, count(*) FROM plans GROUP BY plan_id
  UNION ALL SELECT 'customers', customer_id, count(*) FROM customers GROUP BY customer_id
  UNION ALL SELECT 'contracts', contract_id, count(*) FROM contracts GROUP BY contract_id
  UNION ALL SELECT 'calls', call_id, count(*) FROM calls GROUP BY call_id
) WHERE key_value IS NULL OR rows >= 2
