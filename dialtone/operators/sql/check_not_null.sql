-- Every missing required value in the five core tables (contract_description may be NULL).
SELECT DISTINCT table_name, row_key, column_name FROM (
  SELECT 'cities' AS table_name, city_id AS row_key, 'city_id' AS column_name FROM cities WHERE city_id IS NULL
  UNION ALL SELECT 'cities', city_id, 'city_name' FROM cities WHERE city_name IS NULL
  UNION ALL SELECT 'cities', city_id, 'population' FROM cities WHERE population IS NULL
  UNION ALL SELECT 'cities', city_id, 'avg_income' FROM cities WHERE avg_income IS NULL
  UNION ALL SELECT 'plans', plan_id, 'plan_id' FROM plans WHERE plan_id IS NULL
  UNION ALL SELECT 'plans', plan_id, 'plan_name' FROM plans WHERE plan_name IS NULL
  UNION ALL SELECT 'plans', plan_id, 'minutes' FROM plans WHERE minutes IS NULL
  UNION ALL SELECT 'plans', plan_id, 'sms' FROM plans WHERE sms IS NULL
  UNION ALL SELECT 'plans', plan_id, 'mb' FROM plans WHERE mb IS NULL
  UNION ALL SELECT 'customers', customer_id, 'customer_id' FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', customer_id, 'first_name' FROM customers WHERE first_name IS NULL
  UNION ALL SELECT 'customers', customer_id, 'last_name' FROM customers WHERE last_name IS NULL
  UNION ALL SELECT 'customers', customer_id, 'date_of_birth' FROM customers WHERE date_of_birth IS NULL
  UNION ALL SELECT 'customers', customer_id, 'gender' FROM customers WHERE gender IS NULL
  UNION ALL SELECT 'customers', customer_id, 'city_id' FROM customers WHERE city_id IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'contract_id' FROM contracts WHERE contract_id IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'phone_number' FROM contracts WHERE phone_number IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'start_date' FROM contracts WHERE start_date IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'end_date' FROM contracts WHERE end_date IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'customer_id' FROM contracts WHERE customer_id IS NULL
  UNION ALL SELECT 'contracts', contract_id, 'plan_id' FROM contracts WHERE plan_id IS NULL
  UNION ALL SELECT 'calls', call_id, 'call_id' FROM calls WHERE call_id IS NULL
  UNION ALL SELECT 'calls', call_id, 'contract_id' FROM calls WHERE contract_id IS NULL
  UNION ALL SELECT 'calls', call_id, 'phone_datetime' FROM calls WHERE phone_datetime IS NULL
  UNION ALL SELECT 'calls', call_id, 'called_phone' FROM calls WHERE called_phone IS NULL
  UNION ALL SELECT 'calls', call_id, 'duration' FROM calls WHERE duration IS NULL
)
