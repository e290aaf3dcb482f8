-- References that point to no parent row.
SELECT DISTINCT * FROM (
  SELECT 'customers' AS child_table, customer_id AS row_key, 'city_id' AS column_name, city_id AS missing_id
  FROM customers WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
  UNION ALL
  SELECT 'contracts', contract_id, 'customer_id', customer_id
  FROM contracts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'contracts', contract_id, 'plan_id', plan_id
  FROM contracts WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
  UNION ALL
  SELECT 'calls', call_id, 'contract_id', contract_id
  FROM calls WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL)
)
