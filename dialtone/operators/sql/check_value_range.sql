-- Numbers outside their allowed range; NULLs are not range violations.
SELECT DISTINCT table_name, row_key, column_name FROM (
  SELECT 'cities' AS table_name, city_id AS row_key, 'population' AS column_name FROM cities WHERE population <= 0
  UNION ALL SELECT 'cities', city_id, 'avg_income' FROM cities WHERE avg_income < 0
  UNION ALL SELECT 'plans', plan_id, 'minutes' FROM plans WHERE minutes < 0
  UNION ALL SELECT 'plans', plan_id, 'sms' FROM plans WHERE sms < 0
  UNION ALL SELECT 'plans', plan_id, 'mb' FROM plans WHERE mb < 0
  UNION ALL SELECT 'calls', call_id, 'duration' FROM calls WHERE duration <= 0
)
