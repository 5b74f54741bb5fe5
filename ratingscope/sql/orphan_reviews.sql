SELECT * FROM review r WHERE r.business_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)
