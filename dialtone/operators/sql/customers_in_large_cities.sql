-- Names of customers whose city has more than 20000 people.
SELECT cu.first_name, cu.last_name
FROM customers cu
WHERE cu.city_id IN (SELECT city_id FROM cities WHERE population > 20000)
