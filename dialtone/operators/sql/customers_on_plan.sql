-- Distinct holders of a contract on a plan named 'Freedom...' ignoring case and accents.
SELECT DISTINCT customer_id
FROM contracts
WHERE plan_id IN (SELECT plan_id FROM plans
                  WHERE starts_with(lower(strip_accents(plan_name)), 'freedom'))
ORDER BY customer_id
