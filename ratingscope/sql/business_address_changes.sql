WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
),
valid_business AS (
  SELECT line_id, source_file, line_no, landed_at, fields[1] AS business_id, fields[2] AS full_address,
         coalesce(fields[3], '') AS categories
  FROM business_lines_parsed WHERE len(fields) >= 2 AND fields[1] <> ''
),
newest AS (
  SELECT business_id, full_address, categories, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM valid_business) t WHERE rn = 1
), best_row AS (
  SELECT business_id, full_address, categories FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id
                                 ORDER BY full_address DESC NULLS LAST, categories DESC NULLS LAST) AS rn
    FROM business) t WHERE rn = 1
)
SELECT b.business_id, b.full_address AS old_address, n.full_address AS new_address, n.landed_at
FROM best_row b JOIN newest n USING (business_id)
WHERE b.full_address IS DISTINCT FROM n.full_address
