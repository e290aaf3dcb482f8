-- Rows held by each of the ten tables.
SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cities
UNION ALL SELECT 'plans', count(*) FROM plans
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'calls', count(*) FROM calls
UNION ALL SELECT 'call_batch', count(*) FROM call_batch
UNION ALL SELECT 'call_changes', count(*) FROM call_changes
UNION ALL SELECT 'contract_changes', count(*) FROM contract_changes
UNION ALL SELECT 'id_changes', count(*) FROM id_changes
UNION ALL SELECT 'delete_requests', count(*) FROM delete_requests
