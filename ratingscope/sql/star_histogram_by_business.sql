SELECT business_id, stars, count(*) AS review_count FROM review
WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY business_id, stars
