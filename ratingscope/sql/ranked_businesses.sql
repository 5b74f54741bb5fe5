SELECT business_id, avg_stars, rated_count,
       row_number() OVER (ORDER BY avg_stars DESC NULLS LAST, business_id) AS rank
FROM (SELECT business_id, avg(stars) AS avg_stars, count(stars) AS rated_count FROM review
      WHERE business_id IS NOT NULL GROUP BY business_id) t
