WITH v AS (
  SELECT business_id, full_address, categories, count(*) AS copies FROM business
  GROUP BY business_id, full_address, categories)
SELECT * FROM v WHERE business_id IN (SELECT business_id FROM v GROUP BY business_id HAVING count(*) >= 2)
