SELECT user_id, count(*) AS review_count FROM review
WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY review_count DESC, user_id LIMIT 10
