SELECT user_id, stars FROM review WHERE business_id IN (SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Stanford'))
ORDER BY user_id NULLS FIRST, stars NULLS FIRST
