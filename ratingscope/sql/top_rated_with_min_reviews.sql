SELECT business_id, avg(stars) AS avg_stars, count(stars) AS rated_count
FROM review WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(stars) >= 20
ORDER BY avg_stars DESC, business_id LIMIT 10
