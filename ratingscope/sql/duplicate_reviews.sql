SELECT review_id, sum(copies) AS row_count, count(*) AS version_count FROM (
  SELECT review_id, user_id, business_id, stars, count(*) AS copies FROM review
  GROUP BY review_id, user_id, business_id, stars) v
GROUP BY review_id HAVING sum(copies) >= 2
