SELECT business_id, max(stars) AS score FROM review
WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY business_id
ORDER BY score DESC, business_id LIMIT 10
