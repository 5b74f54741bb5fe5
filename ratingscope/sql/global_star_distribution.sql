SELECT stars, count(*) AS review_count,
       count(*) / (SELECT count(*) FROM review) AS share
FROM review GROUP BY stars
