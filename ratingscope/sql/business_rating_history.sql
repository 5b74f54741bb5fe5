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
),
months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM review_lines),
newest AS (
  SELECT month, review_id, business_id, stars FROM (
    SELECT *, row_number() OVER (PARTITION BY month, review_id
                                 ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
    FROM months JOIN valid_review ON landed_at < month + INTERVAL 1 MONTH) t WHERE rn = 1
),
known AS (
  SELECT month, business_id, stars FROM newest
  UNION ALL
  SELECT month, business_id, stars FROM months CROSS JOIN review
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.month = months.month AND n.review_id = review.review_id)
)
SELECT month, business_id, count(*) AS review_count, avg(stars) AS avg_stars
FROM known WHERE business_id IS NOT NULL GROUP BY month, business_id
