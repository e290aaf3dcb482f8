-- Customers whose gender is not Male or Female, ignoring case but not spaces.
SELECT customer_id, gender FROM customers
WHERE gender IS NOT NULL AND lower(gender) NOT IN ('male', 'female')
