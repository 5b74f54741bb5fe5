WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
top10 AS (SELECT * FROM rating ORDER BY avg_stars DESC NULLS LAST, business_id LIMIT 10)
SELECT * FROM top10 ORDER BY avg_stars DESC NULLS LAST, business_id
