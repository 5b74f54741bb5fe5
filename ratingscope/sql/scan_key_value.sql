SELECT business_id, avg(stars) AS avg_stars FROM review
WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(stars) > 0
