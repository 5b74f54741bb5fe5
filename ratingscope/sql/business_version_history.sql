WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
),
started AS (
  SELECT business_id, full_address, categories, NULL::TIMESTAMP AS valid_from, '' AS source_file, 0 AS line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY business_id
          ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS place FROM business) t
  WHERE place = 1
  UNION ALL
  SELECT fields[1], fields[2], coalesce(fields[3], ''), landed_at, source_file, line_no
  FROM business_lines_parsed WHERE len(fields) >= 2 AND fields[1] <> ''
),
compared AS (
  SELECT *, row_number() OVER w AS place,
         lag(full_address) OVER w AS old_address, lag(categories) OVER w AS old_categories
  FROM started
  WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST, source_file, line_no)
)
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS version, full_address, categories,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM compared
WHERE place = 1 OR full_address IS DISTINCT FROM old_address OR categories IS DISTINCT FROM old_categories
WINDOW w AS (PARTITION BY business_id ORDER BY place)
