WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
top10 AS (SELECT * FROM rating ORDER BY avg_stars DESC NULLS LAST, business_id LIMIT 10),
m AS (SELECT DISTINCT ON (user_id) user_id, name FROM member)
SELECT r.business_id, r.user_id, m.name, r.stars
FROM review r LEFT JOIN m ON r.user_id = m.user_id
WHERE r.business_id IN (SELECT business_id FROM top10)
