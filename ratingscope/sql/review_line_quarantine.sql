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
)
SELECT line_id, source_file, line_no, line, reason FROM review_checked WHERE reason IS NOT NULL
