-- Rows of each core table; a full refresh must read back the same counts.
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cities
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'calls', count(*) FROM calls
