SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS distinct_businesses,
       avg(stars) AS avg_stars_given
FROM review WHERE user_id IS NOT NULL GROUP BY user_id
