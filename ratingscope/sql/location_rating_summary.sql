WITH q AS (
  SELECT DISTINCT term, business_id FROM business JOIN (VALUES ('Palo Alto'), ('Stanford'), ('Seattle'), ('Las Vegas')) AS terms(term) ON contains(business.full_address, terms.term)
)
SELECT t.term, (SELECT count(*) FROM q WHERE q.term = t.term) AS business_count,
       count(r.business_id) AS review_count, avg(r.stars) AS avg_stars
FROM (VALUES ('Palo Alto'), ('Stanford'), ('Seattle'), ('Las Vegas')) AS t(term)
LEFT JOIN q ON q.term = t.term LEFT JOIN review r ON r.business_id = q.business_id
GROUP BY t.term
