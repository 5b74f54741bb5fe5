WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
), best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
)
SELECT business_id, avg_stars, full_address, categories FROM rating JOIN best_row USING (business_id)
