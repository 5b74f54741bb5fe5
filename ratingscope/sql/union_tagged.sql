WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
top10 AS (SELECT * FROM rating ORDER BY avg_stars DESC NULLS LAST, business_id LIMIT 10)
SELECT business_id, avg_stars, CAST(NULL AS VARCHAR) AS full_address, CAST(NULL AS VARCHAR) AS categories,
       CAST(0 AS INTEGER) AS source FROM top10
UNION ALL
SELECT business_id, CAST(NULL AS DOUBLE), full_address, categories, CAST(1 AS INTEGER) FROM business
