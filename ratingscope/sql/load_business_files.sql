WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
),
valid_business AS (
  SELECT line_id, source_file, line_no, landed_at, fields[1] AS business_id, fields[2] AS full_address,
         coalesce(fields[3], '') AS categories
  FROM business_lines_parsed WHERE len(fields) >= 2 AND fields[1] <> ''
)
SELECT * FROM valid_business
