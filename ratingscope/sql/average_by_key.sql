SELECT business_id, sum(stars) AS total, count(stars) AS n, avg(stars) AS average
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
