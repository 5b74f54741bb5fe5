WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT business_id, avg_stars FROM rating WHERE avg_stars IS NOT NULL AND business_id IN (SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Palo Alto'))
ORDER BY avg_stars DESC, business_id LIMIT 10
