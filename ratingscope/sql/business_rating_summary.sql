SELECT business_id, count(*) AS review_count, count(stars) AS rated_count,
       avg(stars) AS avg_stars, min(stars) AS min_stars, max(stars) AS max_stars,
       count(DISTINCT user_id) AS distinct_reviewers
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
