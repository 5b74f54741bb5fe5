WITH best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
), placed AS (
  SELECT business_id, upper(regexp_extract(rtrim(full_address), ', (\p{L}{2}) (\d{5}|\p{L}\d\p{L} \d\p{L}\d)$', 2)) AS place
  FROM best_row WHERE regexp_matches(rtrim(full_address), ', (\p{L}{2}) (\d{5}|\p{L}\d\p{L} \d\p{L}\d)$')
),
per_business AS (
  SELECT business_id, count(*) AS n_rows, sum(stars) AS s, count(stars) AS n_rated
  FROM review WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT place AS postal_code, count(*) AS business_count, CAST(coalesce(sum(n_rows), 0) AS BIGINT) AS review_count,
       sum(s) / sum(n_rated) AS avg_stars
FROM placed LEFT JOIN per_business USING (business_id) GROUP BY place
