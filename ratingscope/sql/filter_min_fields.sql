WITH review_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM review_lines) t
)
SELECT line_id, line FROM review_lines_parsed WHERE len(fields) >= 4
