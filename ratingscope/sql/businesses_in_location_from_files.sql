WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
)
SELECT fields[1] AS business_id, 'Palo Alto' AS location FROM business_lines_parsed
WHERE contains(fields[2], 'Palo Alto') ORDER BY business_id
