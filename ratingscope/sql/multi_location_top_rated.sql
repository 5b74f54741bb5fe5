WITH rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
q AS (SELECT DISTINCT term, business_id FROM business JOIN (VALUES ('Palo Alto'), ('Stanford'), ('Seattle'), ('Las Vegas')) AS terms(term) ON contains(business.full_address, terms.term)),
ranked AS (
  SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY avg_stars DESC, business_id) AS INTEGER) AS rank,
         business_id, avg_stars
  FROM q JOIN rating USING (business_id) WHERE avg_stars IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3
