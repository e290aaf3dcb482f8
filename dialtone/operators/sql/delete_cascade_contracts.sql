-- Calls left after deleting the requested contracts and the calls they made.
SELECT * FROM calls
WHERE contract_id NOT IN (SELECT key FROM delete_requests WHERE table_name = 'contracts')
