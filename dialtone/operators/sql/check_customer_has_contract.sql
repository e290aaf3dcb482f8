-- Customers holding no contract.
SELECT customer_id FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM contracts WHERE customer_id IS NOT NULL)
