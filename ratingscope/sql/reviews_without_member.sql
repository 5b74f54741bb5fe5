SELECT * FROM review r WHERE r.user_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM member m WHERE m.user_id = r.user_id)
