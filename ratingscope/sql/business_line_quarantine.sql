WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
)
SELECT line_id, source_file, line_no, line, CASE WHEN len(fields) < 2 THEN 'too_few_fields' ELSE 'missing_id' END AS reason
FROM business_lines_parsed WHERE NOT (len(fields) >= 2 AND fields[1] <> '')
