WITH review_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM review_lines) t
)
SELECT fields[1] AS review_id, fields[2] AS user_id, fields[3] AS business_id,
       CAST(trim(fields[4]) AS DOUBLE) AS stars
FROM review_lines_parsed WHERE len(fields) >= 4
