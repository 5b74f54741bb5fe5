WITH best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
), placed AS (
  SELECT business_id, upper(regexp_extract(rtrim(full_address), ', (\p{L}{2}) (\d{5}|\p{L}\d\p{L} \d\p{L}\d)$', 1)) AS place
  FROM best_row WHERE regexp_matches(rtrim(full_address), ', (\p{L}{2}) (\d{5}|\p{L}\d\p{L} \d\p{L}\d)$')
),
per_business AS (
  SELECT business_id, count(*) AS n_rows, sum(stars) AS s, count(stars) AS n_rated
  FROM review WHERE business_id IS NOT NULL GROUP BY business_id
), rating AS (
  SELECT business_id, avg(stars) AS avg_stars FROM review WHERE business_id IS NOT NULL GROUP BY business_id
),
ranked AS (
  SELECT place AS state,
         CAST(row_number() OVER (PARTITION BY place ORDER BY avg_stars DESC, business_id) AS INTEGER) AS rank,
         business_id, avg_stars
  FROM placed JOIN rating USING (business_id) WHERE avg_stars IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 3
