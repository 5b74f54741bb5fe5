SELECT DISTINCT user_id FROM review
WHERE user_id IS NOT NULL AND business_id IN (SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Stanford'))
