WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
top10 AS (SELECT * FROM rating ORDER BY avg_stars DESC NULLS LAST, business_id LIMIT 10), best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
)
SELECT ' ' || chr(9) || business_id || chr(9) || coalesce(full_address, '') || chr(9) || coalesce(categories, '')
       || ' ' || CAST(avg_stars AS VARCHAR) AS line
FROM top10 JOIN best_row USING (business_id)
