WITH files AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS line_count,
         CAST(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
  FROM business_lines GROUP BY source_file
)
SELECT source_file, file_date, landed_at,
       CAST(date_diff('day', file_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late,
       line_count
FROM files WHERE CAST(timezone('UTC', landed_at) AS DATE) > file_date
