-- Violations per table and rule, over the same rows as the full validation.
WITH v AS (
WITH nn AS (
  SELECT 'cities' AS t, city_id AS k, 'city_id' AS c FROM cities WHERE city_id IS NULL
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
  UNION ALL SELECT 'calls', call_id, 'duration' FROM calls WHERE duration IS NULL),
rng AS (
  SELECT 'cities' AS t, city_id AS k, 'population' AS c FROM cities WHERE population <= 0
  UNION ALL SELECT 'cities', city_id, 'avg_income' FROM cities WHERE avg_income < 0
  UNION ALL SELECT 'plans', plan_id, 'minutes' FROM plans WHERE minutes < 0
  UNION ALL SELECT 'plans', plan_id, 'sms' FROM plans WHERE sms < 0
  UNION ALL SELECT 'plans', plan_id, 'mb' FROM plans WHERE mb < 0
  UNION ALL SELECT 'calls', call_id, 'duration' FROM calls WHERE duration <= 0),
len AS (
  SELECT 'cities' AS t, city_id AS k, 'city_name' AS c FROM cities WHERE length(city_name) > 100
  UNION ALL SELECT 'plans', plan_id, 'plan_name' FROM plans WHERE length(plan_name) > 100
  UNION ALL SELECT 'customers', customer_id, 'first_name' FROM customers WHERE length(first_name) > 50
  UNION ALL SELECT 'customers', customer_id, 'last_name' FROM customers WHERE length(last_name) > 50
  UNION ALL SELECT 'contracts', contract_id, 'phone_number' FROM contracts WHERE length(phone_number) > 20
  UNION ALL SELECT 'contracts', contract_id, 'contract_description' FROM contracts WHERE length(contract_description) > 255
  UNION ALL SELECT 'calls', call_id, 'called_phone' FROM calls WHERE length(called_phone) > 20),
pk AS (
  SELECT 'cities' AS t, city_id AS k, 'city_id' AS c FROM cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING count(*) > 1
  UNION ALL SELECT 'plans', plan_id, 'plan_id' FROM plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
  UNION ALL SELECT 'customers', customer_id, 'customer_id' FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
  UNION ALL SELECT 'contracts', contract_id, 'contract_id' FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1
  UNION ALL SELECT 'calls', call_id, 'call_id' FROM calls WHERE call_id IS NOT NULL GROUP BY call_id HAVING count(*) > 1),
uq AS (
  SELECT 'cities' AS t, city_id AS k, 'city_name' AS c FROM cities
  WHERE city_name IS NOT NULL AND lower(strip_accents(city_name)) IN
        (SELECT lower(strip_accents(city_name)) FROM cities WHERE city_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'plans', plan_id, 'plan_name' FROM plans
  WHERE plan_name IS NOT NULL AND lower(strip_accents(plan_name)) IN
        (SELECT lower(strip_accents(plan_name)) FROM plans WHERE plan_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'contracts', contract_id, 'phone_number' FROM contracts
  WHERE phone_number IN (SELECT phone_number FROM contracts WHERE phone_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
fk AS (
  SELECT 'customers' AS t, customer_id AS k, 'city_id' AS c FROM customers
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
  UNION ALL SELECT 'contracts', contract_id, 'customer_id' FROM contracts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'contracts', contract_id, 'plan_id' FROM contracts
  WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL)
  UNION ALL SELECT 'calls', call_id, 'contract_id' FROM calls
  WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL)),
per AS (
  SELECT cl.call_id AS k,
         CASE WHEN cl.phone_datetime < CAST(ct.start_date AS TIMESTAMP) THEN 'before_start' ELSE 'after_end' END AS r
  FROM calls cl JOIN contracts ct ON ct.contract_id = cl.contract_id
  WHERE cl.phone_datetime < CAST(ct.start_date AS TIMESTAMP)
     OR cl.phone_datetime >= CAST(ct.end_date + INTERVAL 1 DAY AS TIMESTAMP))
SELECT DISTINCT table_name, row_key, rule, column_name FROM (
  SELECT t AS table_name, k AS row_key, 'not_null' AS rule, c AS column_name FROM nn
  UNION ALL SELECT t, k, 'range', c FROM rng
  UNION ALL SELECT t, k, 'length', c FROM len
  UNION ALL SELECT t, k, 'primary_key', c FROM pk
  UNION ALL SELECT t, k, 'unique', c FROM uq
  UNION ALL SELECT t, k, 'foreign_key', c FROM fk
  UNION ALL SELECT 'contracts', contract_id, 'date_order', 'end_date' FROM contracts WHERE end_date < start_date
  UNION ALL SELECT 'customers', customer_id, 'gender', 'gender' FROM customers
            WHERE gender IS NOT NULL AND lower(gender) NOT IN ('male', 'female')
  UNION ALL SELECT 'calls', k, r, 'phone_datetime' FROM per
)
)
SELECT table_name, rule, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT DISTINCT table_name, rule, row_key, column_name FROM v)
GROUP BY table_name, rule
