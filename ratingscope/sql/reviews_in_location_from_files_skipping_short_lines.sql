WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
), review_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM review_lines) t
),
qualifying AS (SELECT DISTINCT fields[1] AS business_id FROM business_lines_parsed WHERE contains(fields[2], 'Stanford'))
SELECT fields[2] AS user_id, fields[4] AS stars FROM review_lines_parsed
WHERE len(fields) >= 4 AND fields[3] IN (SELECT business_id FROM qualifying)
ORDER BY user_id NULLS FIRST, stars NULLS FIRST
