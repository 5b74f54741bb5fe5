WITH business_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM business_lines) t
), review_lines_parsed AS (
  SELECT *, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, '^') END AS fields
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '\^+$', '') AS body FROM review_lines) t
),
r AS (SELECT fields[3] AS business_id, CAST(trim(fields[4]) AS DOUBLE) AS stars FROM review_lines_parsed
      WHERE len(fields) >= 4),
top10 AS (SELECT business_id, avg(stars) AS avg_stars FROM r GROUP BY business_id
          ORDER BY avg_stars DESC, business_id LIMIT 10),
best AS (
  SELECT business_id, full_address, categories FROM (
    SELECT fields[1] AS business_id, fields[2] AS full_address, coalesce(fields[3], '') AS categories,
           row_number() OVER (PARTITION BY fields[1] ORDER BY fields[2] DESC, coalesce(fields[3], '') DESC) AS rn
    FROM business_lines_parsed) t WHERE rn = 1)
SELECT business_id, full_address, categories, avg_stars FROM top10 JOIN best USING (business_id)
ORDER BY business_id
