-- Every call with its customer, plan and city, and whether it stays in the own network.
SELECT c.call_id, c.contract_id, c.phone_datetime, c.called_phone, c.duration,
       ct.customer_id, cu.gender, cu.city_id, ci.city_name, ct.plan_id, p.plan_name,
       COALESCE(c.called_phone IN (SELECT phone_number FROM contracts WHERE phone_number IS NOT NULL), false) AS on_net
FROM calls c
LEFT JOIN contracts ct ON ct.contract_id = c.contract_id
LEFT JOIN customers cu ON cu.customer_id = ct.customer_id
LEFT JOIN cities ci ON ci.city_id = cu.city_id
LEFT JOIN plans p ON p.plan_id = ct.plan_id
