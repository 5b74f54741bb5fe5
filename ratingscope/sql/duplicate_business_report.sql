SELECT business_id, sum(copies) AS row_count, count(*) AS version_count FROM (
  SELECT business_id, full_address, categories, count(*) AS copies FROM business
  GROUP BY business_id, full_address, categories) v
GROUP BY business_id HAVING sum(copies) >= 2
