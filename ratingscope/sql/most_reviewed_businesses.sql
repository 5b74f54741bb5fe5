SELECT business_id, count(*) AS review_count FROM review
WHERE business_id IS NOT NULL GROUP BY business_id ORDER BY review_count DESC, business_id LIMIT 10
