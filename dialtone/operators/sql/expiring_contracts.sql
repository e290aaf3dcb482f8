-- Contracts ending 0..59 days from today, with their holder.
SELECT ct.contract_id, ct.phone_number, ct.customer_id, cu.first_name, cu.last_name
FROM contracts ct
JOIN customers cu ON cu.customer_id = ct.customer_id
WHERE date_diff('day', current_date, ct.end_date) BETWEEN 0 AND 59
