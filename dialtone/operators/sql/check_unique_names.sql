-- Rows sharing a city or plan name (ignoring case and accents) or a phone number (exactly).
WITH ci AS (SELECT city_id, city_name, lower(strip_accents(city_name)) AS k FROM cities WHERE city_name IS NOT NULL),
pl AS (SELECT plan_id, plan_name, lower(strip_accents(plan_name)) AS k FROM plans WHERE plan_name IS NOT NULL),
ct AS (SELECT contract_id, phone_number FROM contracts WHERE phone_number IS NOT NULL)
SELECT 'cities' AS table_name, city_id AS row_key, 'city_name' AS column_name, city_name AS value
FROM ci WHERE k IN (SELECT k FROM ci GROUP BY k HAVING count(*) > 1)
UNION ALL
SELECT 'plans', plan_id, 'plan_name', plan_name
FROM pl WHERE k IN (SELECT k FROM pl GROUP BY k HAVING count(*) > 1)
UNION ALL
SELECT 'contracts', contract_id, 'phone_number', phone_number
FROM ct WHERE phone_number IN (SELECT phone_number FROM ct GROUP BY phone_number HAVING count(*) > 1)
