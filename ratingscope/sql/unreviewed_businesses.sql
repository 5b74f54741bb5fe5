SELECT DISTINCT business_id FROM business b
WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.business_id = b.business_id)
