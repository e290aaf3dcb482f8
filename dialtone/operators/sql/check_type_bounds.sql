-- Text longer than its declared maximum, in characters.
SELECT DISTINCT table_name, row_key, column_name, length FROM (
  SELECT 'cities' AS table_name, city_id AS row_key, 'city_name' AS column_name,
         CAST(length(city_name) AS INTEGER) AS length FROM cities WHERE length(city_name) > 100
  UNION ALL SELECT 'plans', plan_id, 'plan_name', length(plan_name) FROM plans WHERE length(plan_name) > 100
  UNION ALL SELECT 'customers', customer_id, 'first_name', length(first_name) FROM customers WHERE length(first_name) > 50
  UNION ALL SELECT 'customers', customer_id, 'last_name', length(last_name) FROM customers WHERE length(last_name) > 50
  UNION ALL SELECT 'contracts', contract_id, 'phone_number', length(phone_number) FROM contracts WHERE length(phone_number) > 20
  UNION ALL SELECT 'contracts', contract_id, 'contract_description', length(contract_description) FROM contracts WHERE length(contract_description) > 255
  UNION ALL SELECT 'calls', call_id, 'called_phone', length(called_phone) FROM calls WHERE length(called_phone) > 20
)
