WITH m AS (SELECT DISTINCT ON (user_id) user_id, name, url FROM member),
r AS (SELECT user_id, count(*) AS review_count, avg(stars) AS avg_stars FROM review
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT m.user_id, m.name, m.url, coalesce(r.review_count, 0) AS review_count, r.avg_stars
FROM m LEFT JOIN r USING (user_id)
