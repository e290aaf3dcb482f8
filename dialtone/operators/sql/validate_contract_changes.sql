-- Every problem of every distinct contract change row, judged on its own.
WITH c AS (SELECT DISTINCT * FROM contract_changes),
j AS (SELECT c.*, op IN ('I', 'U') AS up,
             c.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS cust_ok,
             c.plan_id IN (SELECT plan_id FROM plans WHERE plan_id IS NOT NULL) AS plan_ok
      FROM c)
SELECT DISTINCT contract_id, changed_at, op, reason, column_name FROM (
  SELECT contract_id, changed_at, op, 'bad_op' AS reason, 'op' AS column_name FROM j
  WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
  UNION ALL SELECT contract_id, changed_at, op, 'not_null', 'phone_number' FROM j WHERE up AND phone_number IS NULL
  UNION ALL SELECT contract_id, changed_at, op, 'not_null', 'start_date' FROM j WHERE up AND start_date IS NULL
  UNION ALL SELECT contract_id, changed_at, op, 'not_null', 'end_date' FROM j WHERE up AND end_date IS NULL
  UNION ALL SELECT contract_id, changed_at, op, 'not_null', 'customer_id' FROM j WHERE up AND customer_id IS NULL
  UNION ALL SELECT contract_id, changed_at, op, 'not_null', 'plan_id' FROM j WHERE up AND plan_id IS NULL
  UNION ALL SELECT contract_id, changed_at, op, 'date_order', 'end_date' FROM j WHERE up AND end_date < start_date
  UNION ALL SELECT contract_id, changed_at, op, 'length', 'phone_number' FROM j WHERE up AND length(phone_number) > 20
  UNION ALL SELECT contract_id, changed_at, op, 'length', 'contract_description' FROM j
            WHERE up AND length(contract_description) > 255
  UNION ALL SELECT contract_id, changed_at, op, 'foreign_key', 'customer_id' FROM j
            WHERE up AND customer_id IS NOT NULL AND NOT cust_ok
  UNION ALL SELECT contract_id, changed_at, op, 'foreign_key', 'plan_id' FROM j
            WHERE up AND plan_id IS NOT NULL AND NOT plan_ok
)
