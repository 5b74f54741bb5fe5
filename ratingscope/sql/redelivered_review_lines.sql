SELECT line_id, source_file, line_no, first_line_id FROM (
  SELECT *, first_value(line_id) OVER w AS first_line_id, row_number() OVER w AS rn
  FROM review_lines WHERE regexp_replace(line, '\r$', '') <> ''
  WINDOW w AS (PARTITION BY line ORDER BY landed_at, source_file, line_no, line_id)
) t WHERE rn > 1
