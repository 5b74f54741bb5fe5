SELECT user_id, stars, 'review' AS kind FROM review
