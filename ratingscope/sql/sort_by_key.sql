SELECT user_id, stars FROM review ORDER BY user_id NULLS FIRST, stars NULLS FIRST
