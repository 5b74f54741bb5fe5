WITH review_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM review_lines) t
),
review_checked AS (
  SELECT *, len(fields) AS nf, TRY_CAST(trim(fields[4]) AS DOUBLE) AS num,
         CASE WHEN len(fields) < 4 THEN 'too_few_fields'
              WHEN fields[1] = '' OR fields[2] = '' OR fields[3] = '' THEN 'missing_id'
              WHEN TRY_CAST(trim(fields[4]) AS DOUBLE) IS NULL
                OR TRY_CAST(trim(fields[4]) AS DOUBLE) <> floor(TRY_CAST(trim(fields[4]) AS DOUBLE))
                OR TRY_CAST(trim(fields[4]) AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'bad_stars'
         END AS reason
  FROM review_lines_parsed
),
valid_review AS (
  SELECT line_id, source_file, line_no, landed_at, fields[1] AS review_id, fields[2] AS user_id,
         fields[3] AS business_id, num AS stars
  FROM review_checked WHERE reason IS NULL
),
newest_review AS (
  SELECT review_id, user_id, business_id, stars FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM valid_review) t WHERE rn = 1
),
merged_review AS (
  SELECT review_id, user_id, business_id, stars FROM review
  WHERE review_id NOT IN (SELECT review_id FROM newest_review)
  UNION ALL SELECT * FROM newest_review
),
business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
),
valid_business AS (
  SELECT line_id, source_file, line_no, landed_at, fields[1] AS business_id, fields[2] AS full_address,
         coalesce(fields[3], '') AS categories
  FROM business_lines_parsed WHERE len(fields) >= 2 AND fields[1] <> ''
),
newest_business AS (
  SELECT business_id, full_address, categories, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM valid_business) t WHERE rn = 1
),
merged_business AS (
  SELECT business_id, full_address, categories FROM business
  WHERE business_id NOT IN (SELECT business_id FROM newest_business)
  UNION ALL SELECT business_id, full_address, categories FROM newest_business
),
listing AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS place
    FROM merged_business) t WHERE place = 1
)
SELECT review_id, user_id, business_id, stars, full_address, categories, name, url
FROM merged_review LEFT JOIN listing USING (business_id)
LEFT JOIN (SELECT DISTINCT user_id, name, url FROM member) profile USING (user_id)
