WITH m AS (SELECT DISTINCT ON (user_id) user_id, name, url FROM member)
SELECT r.review_id, r.user_id, m.name, m.url, r.stars FROM review r LEFT JOIN m ON r.user_id = m.user_id
WHERE r.business_id IN (SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Stanford'))
